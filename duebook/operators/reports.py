"""Portfolio reports. Unless stated otherwise they take the unified ledger, or any filtered view of it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    date_format,
    desc,
    desc_nulls_last,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    rank,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import DecimalType

from duebook.functions import risk
from duebook.functions.logic import all_not_null
from duebook.functions.money import (
    TOTAL_TYPE,
    Amount,
    divide_cents,
    mean,
    sum_counts,
    total,
    sum_cents,
)
from duebook.functions.text import fill_template, format_value
from duebook.operators.frames import (
    OVERALL,
    constant_table,
    union_all,
    with_overall,
    with_placeholders,
)
from duebook.operators.ledger import (
    filter_alerted_accounts,
    filter_flagged_debtors,
    with_bill_metrics,
)
from duebook.operators.ranking import get_top_rows
from duebook.schemas import FLAG_COLUMNS

ALERTED_SCOPE = "alerted"

# Inclusive upper bound of each aging band, in days past due.
AGING_BAND_UPPER_BOUNDS = (30, 60, 90, 180, 365)
PERCENTILES = (25, 50, 75, 90, 99)
# Quantile sketches store doubles, which are accurate to the cent up to this amount.
_DOUBLE_PRECISION_LIMIT = 10**13
# Number of accounts aggregated into each ``subtotals`` row.
_WEIGHT_COLUMN = "_accounts"


def tier_exposure(accounts: DataFrame) -> DataFrame:
    """Return the account count and total balance per risk tier, ranked by balance."""
    tiers = exposure_by(accounts, "risk_tier")
    return tiers.withColumn(
        "exposure_rank", rank().over(Window.orderBy(desc("total_outstanding")))
    )


def exposure_by(accounts: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the account count and total balance per group."""
    return accounts.groupBy(*keys).agg(
        F.count("*").alias("accounts"),
        total("remaining_balance").alias("total_outstanding"),
    )


def subtotals(accounts: DataFrame) -> DataFrame:
    """Pre-aggregate balance, profit and ``largest_balance`` by tier and flags, grouping null balances separately.

    ``portfolio_kpis`` and ``portfolio_summary`` return the same metrics from this small table as from the accounts.
    """
    grouped = accounts.groupBy(
        "risk_tier",
        "critical_alert",
        *FLAG_COLUMNS,
        all_not_null("remaining_balance").alias("_known"),
    )
    sums = (F.sum(name).alias(name) for name in ("remaining_balance", "net_profit"))
    max_balance = F.max("remaining_balance").alias("largest_balance")
    return grouped.agg(F.count("*").alias(_WEIGHT_COLUMN), *sums, max_balance).drop(
        "_known"
    )


def portfolio_kpis(accounts: DataFrame) -> DataFrame:
    """Compute one row of KPIs in a single pass over the accounts or their ``subtotals``."""
    profit = total("net_profit")
    count_if = _make_account_counter(accounts)
    return accounts.agg(
        count_if(lit(True)).alias("total_accounts"),
        count_if(col("critical_alert")).alias("critical_alerts"),
        total(when(col("critical_alert"), col("remaining_balance"))).alias(
            "critical_exposure"
        ),
        count_if(col("is_blacklisted")).alias("blacklisted_accounts"),
        total("remaining_balance").alias("total_outstanding"),
        mean(
            "remaining_balance",
            _balance_decimal_type(accounts),
            count_if(all_not_null("remaining_balance")),
        ).alias("average_balance"),
        profit.alias("total_net_profit"),
        when(profit >= 0, "net profit").otherwise("net loss").alias("profit_verdict"),
        F.abs(profit).alias("verdict_amount"),
    )


def portfolio_summary(accounts: DataFrame) -> DataFrame:
    """Return one row of ``summary_aggregates`` per scope, ``all`` and ``alerted``. Also accepts ``subtotals``."""
    overall_scope = lit(OVERALL)
    alerted_scope = lit(ALERTED_SCOPE)
    scopes = when(col("critical_alert"), array(overall_scope, alerted_scope)).otherwise(
        array(overall_scope)
    )
    scoped = with_placeholders(
        accounts.withColumn("scope", explode(scopes)),
        ["scope"],
        [[OVERALL], [ALERTED_SCOPE]],
    )
    return scoped.groupBy("scope").agg(
        *summary_aggregates(_make_account_counter(accounts))
    )


def summary_aggregates(
    count_if: Callable[[Column], Column] = F.count_if,
) -> list[Column]:
    """Build the aggregate expressions for a group of accounts. ``count_if`` counts accounts matching a condition."""
    tier_counts = {
        tier: count_if(col("risk_tier") == tier) for tier in sorted(risk.TIERS)
    }
    tier_labels = [
        when(count > 0, fill_template(tier + ": {count}", count=count))
        for tier, count in tier_counts.items()
    ]
    return [
        count_if(isnotnull("risk_tier")).alias("accounts"),
        count_if(col("critical_alert")).alias("critical_alerts"),
        total("remaining_balance").alias("total_outstanding"),
        total("net_profit").alias("total_net_profit"),
        count_if(col("is_blacklisted")).alias("blacklisted_accounts"),
        count_if(col("has_external_debts")).alias("external_debt_accounts"),
        concat_ws(", ", *tier_labels).alias("tier_breakdown"),
    ]


def report_pack(accounts: DataFrame, top_n: int = 5) -> DataFrame:
    """Compute the same metrics per ``report`` and ``item`` for scopes, tiers, billing months and top balances.

    Accounts are pre-aggregated once by month, tier and flags, and the first three reports roll up that result.
    """
    metrics = {
        "accounts": lit(1),
        "alerts": col("critical_alert").cast("int"),
        "balances": isnotnull("remaining_balance").cast("int"),
        "balance": col("remaining_balance"),
        "profit": col("net_profit"),
    }
    scopes = {
        ALERTED_SCOPE: "critical_alert",
        "blacklisted": "is_blacklisted",
        "external_debts": "has_external_debts",
    }
    items = [
        ("scope", lit(OVERALL)),
        ("tier", format_value(col("risk_tier"))),
        ("month", format_value(col("billing_month"))),
    ]
    items += [("scope", when(col(flag), scope)) for scope, flag in scopes.items()]
    labels = array(
        *(
            struct(lit(report).alias("report"), item.alias("item"))
            for report, item in items
        )
    )
    grouped = accounts.groupBy("billing_month", "risk_tier", *scopes.values())
    partial_sums = grouped.agg(
        *(F.sum(value).alias(name) for name, value in metrics.items())
    ).select(inline(labels), *metrics)

    order = [
        desc_nulls_last("remaining_balance"),
        asc_nulls_last("debtor_id"),
        asc_nulls_last("net_profit"),
    ]
    top_accounts = get_top_rows(accounts, order, top_n).withColumns(
        {"report": lit("top"), "item": format_value(col("place"))}
    )
    top_accounts = top_accounts.withColumns(metrics).select(
        "report", "item", "debtor_id", *metrics
    )
    combined = partial_sums.where(all_not_null("item")).unionByName(
        top_accounts, allowMissingColumns=True
    )
    return (
        with_placeholders(
            combined,
            ["report", "item"],
            [("scope", scope) for scope in (OVERALL, *scopes)],
        )
        .groupBy("report", "item", "debtor_id")
        .agg(
            sum_counts("accounts").alias("accounts"),
            sum_counts("alerts").alias("critical_alerts"),
            total("balance").alias("total_outstanding"),
            total("profit").alias("total_net_profit"),
            divide_cents(
                sum_cents("balance"), F.sum("balances"), _balance_decimal_type(accounts)
            ).alias("average_balance"),
            when(total("profit") >= 0, "Profit").otherwise("Loss").alias("result"),
        )
    )


def quick_insights(views: Mapping[str, DataFrame]) -> DataFrame:
    """Compute dashboard metrics, one row per named view. ``commonest_tier`` is ``none`` for an empty view."""
    labelled = union_all(
        view.select(
            lit(name).alias("view_name"),
            "risk_tier",
            "critical_alert",
            "remaining_balance",
            "net_profit",
        )
        for name, view in views.items()
    )
    per_tier = labelled.groupBy("view_name", "risk_tier").agg(
        F.count("*").alias("accounts"),
        F.count_if("critical_alert").alias("alerts"),
        F.sum("remaining_balance").alias("outstanding"),
        F.sum("net_profit").alias("profit"),
    )
    tier = col("risk_tier")
    count = col("accounts")
    most_common_tier = min_by(tier, when(tier.isNotNull(), struct(-count, tier)))
    return (
        with_placeholders(per_tier, ["view_name"], [[name] for name in views])
        .groupBy("view_name")
        .agg(
            sum_counts(count).alias("total_accounts"),
            sum_counts("alerts").alias("critical_alerts"),
            sum_counts(when(tier == risk.SEVERE, count)).alias("severe_accounts"),
            total("outstanding").alias("total_outstanding"),
            total("profit").alias("total_net_profit"),
            coalesce(most_common_tier, lit("none")).alias("commonest_tier"),
        )
    )


def top_balances(
    accounts: DataFrame, top_n: int = 5, groups: DataFrame | None = None
) -> DataFrame:
    """Return the ``top_n`` largest balances, with their row number in ``place``.

    ``groups`` optionally supplies the accounts' ``subtotals``. The ``top_n``-th largest group maximum is a lower bound
    on the result, so filtering on it lets the scan skip data that contains only smaller balances.
    """
    if groups is not None:
        top_groups = (
            groups.select("largest_balance")
            .dropna()
            .orderBy(desc("largest_balance"))
            .take(top_n)
        )
        if top_groups and len(top_groups) == top_n:
            accounts = accounts.where(
                col("remaining_balance") >= top_groups[-1].largest_balance
            )
    return get_top_rows(
        accounts.select("debtor_id", "debtor_name", "remaining_balance"),
        _order_by_balance_desc(),
        top_n,
    )


def alert_feed(accounts: DataFrame, top_n: int = 4) -> DataFrame:
    """Return the most overdue alerted accounts, flagging those that are undated or not yet overdue for review."""
    days = col("days_past_due")
    needs_review = days.isNull() | (days <= 0)
    description = when(
        needs_review, "Alerted but not known to be overdue: please review"
    ).otherwise(fill_template("{days} days overdue", days=days))
    alerts = filter_alerted_accounts(accounts).select(
        "debtor_id", "debtor_name", "days_past_due", "remaining_balance"
    )
    feed = get_top_rows(alerts, _order_by_days_past_due_desc(), top_n)
    return feed.withColumns({"needs_review": needs_review, "description": description})


def alert_feed_by_tier(alerts: DataFrame, top_n: int = 4) -> DataFrame:
    """Return the most overdue rows of ``alerts`` per tier. Spark also applies the limit before the shuffle."""
    row_number = (
        F.row_number()
        .over(Window.partitionBy("risk_tier").orderBy(*_order_by_days_past_due_desc()))
        .alias("place")
    )
    ranked = alerts.select(
        "risk_tier",
        row_number,
        "debtor_id",
        "debtor_name",
        "days_past_due",
        "remaining_balance",
    )
    return ranked.where(col("place") <= top_n)


def debtor_exposure(
    ledger: DataFrame,
    registry: DataFrame,
    as_of: date,
    severe_above: Amount = risk.SEVERE_THRESHOLD,
) -> DataFrame:
    """Aggregate the raw ledger to one row per debtor. Aggregating before the join makes the join key unique."""
    debtors = _aggregate_by_debtor(
        with_bill_metrics(ledger, as_of),
        F.max("remaining_balance").alias("largest_balance"),
    )
    # All of a debtor's accounts have the same flags, so the largest balance determines the worst tier.
    worst_tier = risk.risk_tier(
        col("largest_balance"), risk.flagged(), severe_above
    ).alias("worst_tier")
    tiered = debtors.join(filter_flagged_debtors(registry), "debtor_id", "left").select(
        *debtors.columns, worst_tier
    )
    return tiered.drop("largest_balance")


def debtor_totals(accounts: DataFrame) -> DataFrame:
    """Compute the same result as ``debtor_exposure`` from accounts that already have a risk tier."""
    tiers = lit(list(risk.TIERS))
    worst_tier_position = F.min(array_position(tiers, col("risk_tier"))).cast("int")
    return _aggregate_by_debtor(
        accounts, get(tiers, worst_tier_position - 1).alias("worst_tier")
    )


def aging_by_tier(
    accounts: DataFrame, upper_bounds: Sequence[int] = AGING_BAND_UPPER_BOUNDS
) -> DataFrame:
    """Aggregate open balances by tier and aging band, with each band's share of the tier total."""
    days = col("days_past_due")
    band = when(days.isNull(), "unknown").when(days <= 0, "not_due")
    for previous_bound, upper_bound in zip((0, *upper_bounds), upper_bounds):
        band = band.when(days <= upper_bound, f"{previous_bound + 1}-{upper_bound}")
    band_totals = (
        accounts.where(col("remaining_balance") > 0)
        .groupBy(
            "risk_tier", band.otherwise(f"over_{upper_bounds[-1]}").alias("age_band")
        )
        .agg(
            F.count("*").alias("accounts"),
            count_distinct("debtor_id").alias("debtors"),
            total("remaining_balance").alias("total_outstanding"),
        )
    )
    tier_total = F.sum("total_outstanding").over(Window.partitionBy("risk_tier"))
    return band_totals.withColumn(
        "share_of_tier",
        col("total_outstanding").cast("double") / tier_total.cast("double"),
    )


def balance_quantiles(
    accounts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate balance percentiles per tier and for ``all``, using mergeable sketches with at most 0.05% rank error."""
    estimates = percentile_approx(
        "remaining_balance", [pct / 100 for pct in percentiles], 2_000
    )
    per_tier = (
        with_overall(accounts.where(all_not_null("remaining_balance")), "risk_tier")
        .groupBy("risk_tier")
        .agg(F.count("*").alias("accounts"), estimates.alias("balance"))
        .withColumn("pct", lit(list(percentiles)))
    )
    quantiles = per_tier.select(
        "risk_tier", "accounts", inline(arrays_zip("pct", "balance"))
    ).select("risk_tier", "pct", "accounts", "balance")
    # Safe to collect: one row per tier and percentile.
    rows = quantiles.collect()
    if any(abs(row.balance) >= _DOUBLE_PRECISION_LIMIT for row in rows):
        nearest_balances = accounts.agg(
            *(_nearest_balance(row.risk_tier, row.balance) for row in rows)
        ).first()
        rows = [(*row[:-1], balance) for row, balance in zip(rows, nearest_balances)]
    return constant_table(accounts.sparkSession, rows, quantiles.schema)


def distinct_debtors(accounts: DataFrame) -> DataFrame:
    """Estimate distinct debtors per billing period and tier, with ``all`` totals. The standard error is under 1%.

    Totals merge the per-group HyperLogLog sketches, so each account is added to only one sketch.
    """
    period = coalesce(date_format("billing_month", "yyyy-MM"), lit("unknown"))
    sketches = (
        accounts.groupBy(
            trunc("billing_month", "month").alias("billing_month"), "risk_tier"
        )
        .agg(
            F.count("*").alias("accounts"),
            hll_sketch_agg("debtor_id", 14).alias("sketch"),
        )
        .withColumn("billing_period", period)
    )
    return (
        with_overall(with_overall(sketches, "billing_period"), "risk_tier")
        .groupBy("billing_period", "risk_tier")
        .agg(
            F.sum("accounts").alias("accounts"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("debtors"),
        )
    )


def _make_account_counter(accounts: DataFrame) -> Callable[[Column], Column]:
    """Return a ``count_if`` function that counts accounts in either account-level rows or ``subtotals``."""
    if _WEIGHT_COLUMN not in accounts.columns:
        return F.count_if
    return lambda condition: sum_counts(when(condition, col(_WEIGHT_COLUMN)))


def _aggregate_by_debtor(bills: DataFrame, extra_aggregate: Column) -> DataFrame:
    balance = col("remaining_balance")
    return (
        bills.where(all_not_null("debtor_id"))
        .groupBy("debtor_id")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(balance > 0).alias("open_accounts"),
            total(balance).alias("total_outstanding"),
            total("net_profit").alias("total_net_profit"),
            F.max(when(balance > 0, col("days_past_due"))).alias("max_days_past_due"),
            extra_aggregate,
        )
    )


def _balance_decimal_type(accounts: DataFrame) -> DecimalType:
    """Return a decimal type with scale 2 and enough precision for any ``remaining_balance``."""
    dtype = accounts.schema["remaining_balance"].dataType
    return (
        DecimalType(dtype.precision - dtype.scale + 2, 2)
        if isinstance(dtype, DecimalType)
        else TOTAL_TYPE
    )


def _nearest_balance(tier: str, estimate: Decimal) -> Column:
    balance = when(
        (col("risk_tier") == tier) | lit(tier == OVERALL), col("remaining_balance")
    )
    return min_by(
        balance,
        when(balance.isNotNull(), struct(F.abs(balance - lit(estimate)), balance)),
    )


def _order_by_balance_desc() -> list[Column]:
    return [
        desc_nulls_last("remaining_balance"),
        asc_nulls_last("debtor_id"),
        asc_nulls_last("debtor_name"),
    ]


def _order_by_days_past_due_desc() -> list[Column]:
    return [desc_nulls_last("days_past_due"), *_order_by_balance_desc()]
