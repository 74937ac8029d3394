"""Jobs that report on the portfolio.

Jobs read the raw USD tables by default. With ``ledger_dir``, they read the published ledger in its own currency and
skip the join. ``view`` is a SQL query, such as ``SELECT * FROM ledger WHERE net_profit < 0``, that restricts a report
to the accounts it returns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duebook.defaults import REPORTING_DATE, SEED
from duebook.operators import charts, reports
from duebook.operators.currency import get_ledger_currency
from duebook.operators.ledger import filter_flagged_debtors, build_unified_ledger
from duebook.operators.sampling import with_row_draw
from duebook.plans.ledger import (
    load_accounts,
    load_bills,
    load_validated_inputs,
    read_published_ledger,
    unified_ledger_in_rand,
)
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Inputs

MONTHLY_PNL = "charts/monthly_pnl"
BALANCE_HISTOGRAM = "charts/balance_histogram"
RISK_MATRIX = "charts/risk_matrix_points"


def published_ledger_reports(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output_dir: str | None = None,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Report KPIs, tier and monthly totals, and top balances for the published ledger, in its currency.

    If ``ledger_dir`` is omitted, the ZAR ledger is published first.
    """
    if ledger_dir:
        accounts = read_published_ledger(spark, ledger_dir)
    else:
        accounts = unified_ledger_in_rand(
            spark, inputs, output_dir=output_dir, as_of=as_of
        )
    return reports.report_pack(accounts).withColumn(
        "currency", lit(get_ledger_currency(accounts).code)
    )


def tier_exposure(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    view: str | None = None,
) -> DataFrame:
    """Aggregate exposure by risk tier."""
    return reports.tier_exposure(
        _load_tiered_accounts(spark, inputs, ledger_dir, as_of, view)
    )


def portfolio_kpis(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    view: str | None = None,
) -> DataFrame:
    """Compute portfolio KPIs: account count, alert exposure, blacklist count, average balance and profitability."""
    return reports.portfolio_kpis(
        _load_tiered_accounts(spark, inputs, ledger_dir, as_of, view)
    )


def portfolio_summary(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    view: str | None = None,
) -> DataFrame:
    """Summarise all accounts and alerted accounts, each with a breakdown by tier."""
    return reports.portfolio_summary(
        _load_tiered_accounts(spark, inputs, ledger_dir, as_of, view)
    )


def top_balances(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    count: int = 5,
) -> DataFrame:
    """List the accounts with the largest remaining balances."""
    return reports.top_balances(load_bills(spark, inputs, ledger_dir), count)


def alert_feed(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    view: str | None = None,
    count: int = 4,
) -> DataFrame:
    """List the alerted accounts with the most days past due."""
    return reports.alert_feed(
        _load_tiered_accounts(spark, inputs, ledger_dir, as_of, view), count
    )


def debtor_exposure(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Aggregate accounts by debtor: outstanding balance, days past due and highest risk tier."""
    if ledger_dir:
        return reports.debtor_totals(read_published_ledger(spark, ledger_dir))
    return reports.debtor_exposure(
        *load_validated_inputs(spark, inputs, spread=False), as_of
    )


def aging_by_tier(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Aggregate open balances by risk tier and aging bucket."""
    return reports.aging_by_tier(
        _load_tiered_accounts(spark, inputs, ledger_dir, as_of)
    )


def balance_quantiles_approx(
    spark: SparkSession, inputs: Inputs, *, ledger_dir: str | None = None
) -> DataFrame:
    """Compute approximate balance percentiles per tier and overall, e.g. to tune the Severe threshold."""
    return reports.balance_quantiles(_load_tiered_accounts(spark, inputs, ledger_dir))


def distinct_debtors_approx(
    spark: SparkSession, inputs: Inputs, *, ledger_dir: str | None = None
) -> DataFrame:
    """Compute approximate distinct debtor counts per month and per tier."""
    return reports.distinct_debtors(_load_tiered_accounts(spark, inputs, ledger_dir))


def monthly_pnl(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Write the P&L chart data: net profit per billing month, labelled as profit or loss."""
    pnl_by_month = charts.monthly_pnl(load_bills(spark, inputs, ledger_dir)).drop(
        "accounts"
    )
    return OutputFolder(spark, output_dir).store(MONTHLY_PNL, pnl_by_month)


def balance_histogram(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output_dir: str | None = None,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    view: str | None = None,
    bins: int = 30,
) -> DataFrame:
    """Write the balance histogram data: account counts per balance bin and alert status."""
    # The unfiltered ledger's balance range does not depend on the registry, so skip a second join.
    bounds = (
        None if view or ledger_dir else charts.balance_range(load_bills(spark, inputs))
    )
    histogram = charts.balance_histogram(
        load_accounts(spark, inputs, as_of, view, ledger_dir=ledger_dir), bins, bounds
    )
    return OutputFolder(spark, output_dir).store(BALANCE_HISTOGRAM, histogram)


def risk_matrix_points(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output_dir: str | None = None,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write the risk matrix data: days past due, balance and tier for every account."""
    points = charts.risk_matrix(_load_tiered_accounts(spark, inputs, ledger_dir, as_of))
    return OutputFolder(spark, output_dir).store(RISK_MATRIX, points)


def risk_matrix_sample(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    per_tier: int = 500,
    seed: int = SEED,
) -> DataFrame:
    """Sample risk matrix points for plotting, stratified by tier, and include the sampling weights."""
    if ledger_dir:
        accounts = with_row_draw(read_published_ledger(spark, ledger_dir), seed)
    else:
        ledger, registry = load_validated_inputs(spark, inputs, spread=False)
        accounts = build_unified_ledger(
            with_row_draw(ledger, seed), filter_flagged_debtors(registry), as_of
        )
    return charts.risk_matrix_sample(accounts, per_tier)


def _load_tiered_accounts(
    spark: SparkSession,
    inputs: Inputs,
    ledger_dir: str | None,
    as_of: date = REPORTING_DATE,
    view: str | None = None,
) -> DataFrame:
    """Load accounts with risk tiers, for reports that do not distinguish false from null in flags and alerts."""
    return load_accounts(
        spark, inputs, as_of, view, ledger_dir=ledger_dir, only_true_flags=True
    )


JOBS = (
    published_ledger_reports,
    tier_exposure,
    portfolio_kpis,
    portfolio_summary,
    top_balances,
    alert_feed,
    debtor_exposure,
    aging_by_tier,
    balance_quantiles_approx,
    distinct_debtors_approx,
    monthly_pnl,
    balance_histogram,
    risk_matrix_points,
    risk_matrix_sample,
)
