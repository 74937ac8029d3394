"""Build the unified ledger from raw bills. Each row in either is an *account*; a debtor can have many."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import DecimalType

from duebook.errors import FanOutError
from duebook.functions import risk
from duebook.functions.logic import all_not_null
from duebook.functions.money import Amount, sum_counts
from duebook.operators.joins import lookup_join
from duebook.schemas import FLAG_COLUMNS


def build_unified_ledger(
    ledger: DataFrame,
    registry: DataFrame,
    as_of: date,
    severe_threshold: Amount = risk.SEVERE_THRESHOLD,
    also: Sequence[str] = (),
) -> DataFrame:
    """Enrich each bill with its debtor's flags, balance, profit, days past due, critical alert and risk tier.

    ``also`` lists extra registry columns to include. Use ``check_join_fanout`` to validate the registry.
    """
    balance = col("remaining_balance")
    return with_bill_metrics(join_registry(ledger, registry, also), as_of).withColumns(
        {
            "critical_alert": risk.critical_alert(balance, risk.flagged()),
            "risk_tier": risk.risk_tier(balance, risk.flagged(), severe_threshold),
        }
    )


def join_registry(
    ledger: DataFrame, registry: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Left join the flags from a registry with one row per debtor. Flags are null for an unmatched or null id."""
    return lookup_join(
        ledger, registry.select("debtor_id", *FLAG_COLUMNS, *also), ["debtor_id"]
    )


def filter_flagged_debtors(registry: DataFrame) -> DataFrame:
    """Return the flagged debtors, which determine tiers and true alerts. Joining only these leaves other flags null."""
    return registry.where(risk.flagged())


def with_bill_metrics(ledger: DataFrame, as_of: date) -> DataFrame:
    """Add the metrics that do not need the registry: balance, profit and days past due."""
    days = risk.days_past_due(col("billing_month"), as_of)
    return with_balance_and_profit(ledger).withColumn("days_past_due", days)


def with_balance_and_profit(ledger: DataFrame) -> DataFrame:
    """Add ``remaining_balance`` and ``net_profit``, to two decimal places. Both may be negative."""
    debt_type = ledger.schema["original_debt"].dataType
    # Subtraction needs one more integer digit than its operands.
    result_type = DecimalType(min(debt_type.precision - debt_type.scale + 3, 38), 2)
    return ledger.withColumns(
        {
            "remaining_balance": (col("original_debt") - col("amount_paid")).cast(
                result_type
            ),
            "net_profit": (col("amount_paid") - col("cost_to_acquire")).cast(
                result_type
            ),
        }
    )


def filter_alerted_accounts(accounts: DataFrame) -> DataFrame:
    """Return the accounts whose ``critical_alert`` is true, excluding false and null."""
    return accounts.where("critical_alert")


def filter_settled_accounts(accounts: DataFrame) -> DataFrame:
    """Return paid-off and overpaid accounts with their flags and alert, which must be false for all of them."""
    return accounts.where(col("remaining_balance") <= 0).select(
        "debtor_id",
        "original_debt",
        "amount_paid",
        "remaining_balance",
        *FLAG_COLUMNS,
        "critical_alert",
    )


def find_duplicate_debtors(registry: DataFrame) -> DataFrame:
    """Return the duplicate debtor ids in the registry, with their row counts in ``registry_rows``."""
    counts = (
        registry.where(all_not_null("debtor_id"))
        .groupBy("debtor_id")
        .agg(count("*").alias("registry_rows"))
    )
    return counts.where(col("registry_rows") > 1)


def find_join_fanout(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the debtors whose bills would be duplicated by the registry join, using only row counts."""
    bill_counts = ledger.groupBy("debtor_id").agg(count("*").alias("ledger_rows"))
    extra_rows = col("ledger_rows") * (col("registry_rows") - 1)
    return (
        find_duplicate_debtors(registry)
        .join(bill_counts, "debtor_id")
        .withColumn("extra_rows", extra_rows)
    )


def require_no_fanout(fanout: DataFrame) -> None:
    """Raise ``FanOutError`` unless the result of ``find_join_fanout`` is empty."""
    num_debtors, extra_rows, example_id = fanout.agg(
        count("*"), sum_counts("extra_rows"), F.min("debtor_id")
    ).first()
    if num_debtors:
        raise FanOutError(
            f"the registry repeats {num_debtors} billed debtor(s), such as {example_id}, "
            f"and would add {extra_rows} row(s) to the ledger"
        )


def check_join_fanout(ledger: DataFrame, registry: DataFrame) -> None:
    """Raise ``FanOutError`` if the registry join would fan out. Scans the ledger only if the registry has duplicates."""
    if not find_duplicate_debtors(registry).isEmpty():
        require_no_fanout(find_join_fanout(ledger, registry))
