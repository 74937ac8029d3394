"""Jobs that build, convert and validate the unified ledger."""

from __future__ import annotations

import logging
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from duebook.defaults import REPORTING_DATE
from duebook.functions.money import Amount, to_decimal
from duebook.functions.risk import SEVERE_THRESHOLD
from duebook.operators import currency, quality
from duebook.operators.currency import FALLBACK_RATE
from duebook.operators.ledger import (
    filter_alerted_accounts,
    check_join_fanout,
    filter_flagged_debtors,
    filter_settled_accounts,
    build_unified_ledger,
    with_balance_and_profit,
)
from duebook.operators.sizing import ensure_parallelism
from duebook.operators.sql_access import apply_view
from duebook.schemas import ACCOUNTS, RAND_ACCOUNTS
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import (
    Inputs,
    is_csv,
    load,
    locate_table,
    read_table,
    reporting_file_faults,
    scan_csv,
)
from duebook.sources.workspace import materialise

log = logging.getLogger(__name__)

UNIFIED_LEDGER = "unified_ledger"
RATE_USED = "exchange_rate_used"


def unified_ledger_build(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    severe_above: Amount = SEVERE_THRESHOLD,
) -> DataFrame:
    """Validate and join the ledger and registry, derive balances, alerts and tiers, and publish the result."""
    ledger, registry = load_validated_inputs(spark, inputs)
    return publish_ledger(
        OutputFolder(spark, output_dir),
        build_unified_ledger(ledger, registry, as_of, severe_above),
    )


def unified_ledger_in_rand(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    severe_above: Amount = SEVERE_THRESHOLD,
    fallback_rate: Amount = FALLBACK_RATE,
) -> DataFrame:
    """Publish the unified ledger in ZAR at the reporting date's exchange rate, and record the rate used."""
    ledger, registry = load_validated_inputs(spark, inputs)
    output = OutputFolder(spark, output_dir)
    output.write_csv(
        RATE_USED,
        currency.resolve_rate(
            load(spark, inputs, "rate_responses"), as_of, fallback_rate
        ),
    )
    return publish_ledger(
        output,
        unify_in_rand(
            ledger, registry, as_of, read_recorded_rate(output), severe_above
        ),
    )


def exchange_rate_audit(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output_dir: str | None = None,
    fallback_rate: Amount = FALLBACK_RATE,
) -> DataFrame:
    """Report which exchange rate each logged rate service response resolves to, and why."""
    audit = currency.parse_rate_responses(
        load(spark, inputs, "rate_responses"), fallback_rate
    )
    OutputFolder(spark, output_dir).write_csv("exchange_rate_audit", audit)
    return audit


def monthly_rand_revaluation(
    spark: SparkSession,
    inputs: Inputs,
    *,
    as_of: date = REPORTING_DATE,
    fallback_rate: Amount = FALLBACK_RATE,
) -> DataFrame:
    """Compute the FX gain or loss in ZAR on open balances since billing, per billing month."""
    ledger = load(spark, inputs, "master_ledger")
    responses = load(spark, inputs, "rate_responses")
    return currency.revalue_months(ledger, responses, as_of, fallback_rate)


def ledger_quality_checks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count duplicate debtor IDs, duplicate rows and negative debts in the raw ledger. Failures only log warnings."""
    return quality.warn_on_failures(
        quality.check_ledger(load(spark, inputs, "master_ledger")), "master_ledger"
    )


def critical_accounts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return full rows for alerted accounts: those with an open balance and a debtor flagged in the registry."""
    return filter_alerted_accounts(
        load_accounts(spark, inputs, as_of, ledger_dir=ledger_dir, only_true_flags=True)
    )


def settled_accounts(
    spark: SparkSession, inputs: Inputs, *, ledger_dir: str | None = None
) -> DataFrame:
    """List paid-off and overpaid accounts, to confirm that none of them has an alert."""
    return filter_settled_accounts(load_accounts(spark, inputs, ledger_dir=ledger_dir))


def load_accounts(
    spark: SparkSession,
    inputs: Inputs,
    as_of: date = REPORTING_DATE,
    view: str | None = None,
    *,
    ledger_dir: str | None = None,
    spread: bool = False,
    only_true_flags: bool = False,
) -> DataFrame:
    """Read the published ledger from ``ledger_dir`` if given, otherwise lazily build the USD ledger from the raw tables.

    ``view`` is a SQL query on ``ledger`` that filters the accounts. ``spread`` ensures enough parallelism for jobs with
    expensive per-row work. ``only_true_flags`` filters the registry to flagged debtors before the join, for jobs that
    treat false and null flags the same.
    """
    if ledger_dir:
        return apply_view(read_published_ledger(spark, ledger_dir), view)
    ledger, registry = load_validated_inputs(spark, inputs, spread)
    registry_to_join = (
        filter_flagged_debtors(registry)
        if only_true_flags and view is None
        else registry
    )
    return apply_view(build_unified_ledger(ledger, registry_to_join, as_of), view)


def load_bills(
    spark: SparkSession, inputs: Inputs, ledger_dir: str | None = None
) -> DataFrame:
    """Load accounts with their balance and profit, for jobs that do not need the registry join."""
    if ledger_dir:
        return read_published_ledger(spark, ledger_dir)
    return with_balance_and_profit(load(spark, inputs, "master_ledger"))


def build_accounts(
    spark: SparkSession, inputs: Inputs, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the unified USD ledger, for jobs that write it or an output derived from all its rows."""
    return build_unified_ledger(*load_validated_inputs(spark, inputs), as_of)


def load_materialised_accounts(
    spark: SparkSession, inputs: Inputs, ledger_dir: str | None, as_of: date
) -> DataFrame:
    """Read the published ledger, or build and materialise one, so that repeated reads are cheap."""
    return (
        read_published_ledger(spark, ledger_dir)
        if ledger_dir
        else materialise(build_accounts(spark, inputs, as_of))
    )


def read_published_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read ``unified_ledger`` from ``ledger_dir`` with its currency's schema, materialising it if only CSV exists."""
    path = locate_table(spark, ledger_dir, UNIFIED_LEDGER)
    with reporting_file_faults(path):
        raw_df = scan_csv(spark, path) if is_csv(path) else spark.read.parquet(path)
    schema = (
        RAND_ACCOUNTS
        if currency.get_ledger_currency(raw_df) == currency.RAND
        else ACCOUNTS
    )
    accounts = read_table(
        spark, path if is_csv(path) else raw_df, schema, UNIFIED_LEDGER
    )
    return materialise(accounts) if is_csv(path) else accounts


def load_validated_inputs(
    spark: SparkSession, inputs: Inputs, spread: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Load the raw ledger and registry, validating their schemas and checking for join fan-out."""
    ledger = load(spark, inputs, "master_ledger")
    registry = load(spark, inputs, "risk_registry")
    check_join_fanout(ledger, registry)
    return ensure_parallelism(ledger) if spread else ledger, registry


def unify_in_rand(
    ledger: DataFrame,
    registry: DataFrame,
    as_of: date,
    rate: Decimal,
    severe_above: Amount = SEVERE_THRESHOLD,
) -> DataFrame:
    """Build the unified ledger in ZAR. The USD threshold is also converted; otherwise most alerts would be Severe."""
    accounts = build_unified_ledger(
        currency.convert_inputs(ledger, rate),
        registry,
        as_of,
        to_decimal(severe_above) * rate,
    )
    return accounts.withColumn("exchange_rate_used", currency.rate_literal(rate))


def read_recorded_rate(output: OutputFolder) -> Decimal:
    """Read back the recorded exchange rate. Converting with it keeps the ledger consistent with the rate record."""
    record = output.read_csv(RATE_USED, currency.RATE_RECORD_SCHEMA).first()
    if record.outcome != currency.LIVE:
        log.warning(
            "no live exchange rate (%s); using the fallback %s",
            record.outcome,
            record.exchange_rate_used,
        )
    return record.exchange_rate_used


def publish_ledger(output: OutputFolder, accounts: DataFrame) -> DataFrame:
    """Write the unified ledger as Parquet and CSV, and return the published rows.

    Downstream jobs read the Parquet copy because CSV cannot distinguish a debtor named ``NA`` from a null name.
    """
    observation = Observation()
    observed_df = accounts.observe(
        observation,
        count("*").alias("accounts"),
        count_if("critical_alert").alias("alerted"),
    )
    published_df = output.store(UNIFIED_LEDGER, observed_df)
    output.write_csv(UNIFIED_LEDGER, published_df)
    log.info("%(alerted)d of %(accounts)d accounts are alerted", observation.get)
    return published_df


JOBS = (
    unified_ledger_build,
    unified_ledger_in_rand,
    exchange_rate_audit,
    monthly_rand_revaluation,
    ledger_quality_checks,
    critical_accounts,
    settled_accounts,
)
