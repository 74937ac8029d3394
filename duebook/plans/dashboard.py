"""Dashboard jobs: metrics, the accounts table and user SQL queries.

``view`` is a SQL query such as those in ``VIEWS``. When set, the job processes only the accounts it returns.
``ledger_dir`` is a directory containing a published ``unified_ledger`` in Parquet or CSV format. When set, the job
reads that ledger instead of rebuilding it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duebook.defaults import REPORTING_DATE
from duebook.functions.money import Amount
from duebook.operators import browse, panels, reports, sql_access
from duebook.operators.browse import TableRequest
from duebook.operators.currency import FALLBACK_RATE, convert_ledger, ensure_rand
from duebook.operators.frames import union_all
from duebook.operators.ledger import build_unified_ledger, with_bill_metrics
from duebook.operators.ranking import with_rank
from duebook.plans.ledger import (
    UNIFIED_LEDGER,
    build_accounts,
    load_accounts,
    load_validated_inputs,
    read_published_ledger,
    load_materialised_accounts,
)
from duebook.schemas import ACCOUNTS, LEDGER_COLUMNS
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Inputs, load
from duebook.sources.workspace import materialise

DASHBOARD_LEDGER = f"dashboard/{UNIFIED_LEDGER}"

VIEWS = {
    "all": "SELECT * FROM ledger",
    "large_alerts": "SELECT * FROM ledger WHERE critical_alert AND remaining_balance > 5000",
    "loss_making": "SELECT * FROM ledger WHERE net_profit < 0",
    "settled_alerts": "SELECT * FROM ledger WHERE critical_alert AND remaining_balance <= 0",
}

LARGE_ALERTS = (
    "SELECT * FROM ledger WHERE critical_alert AND remaining_balance > :min_balance"
)
LARGE_ALERTS_PARAMETERS = {"min_balance": 5000}

# Substrings that match a name, a tier, a date and an amount, respectively.
SEARCH_TERMS = ("ÉLVE", "sever", "2025-02-15", "77.7")

TABLE_REQUESTS = {
    "large_alerts": {
        "view": VIEWS["large_alerts"],
        "search": "CRIT",
        "sort_by": "days_past_due",
        "page": 2,
    },
    "watch": {
        "search": "watch",
        "sort_by": "debtor_name",
        "descending": False,
        "page": 101,
    },
    "amount": {"search": "77.7"},
    "losses": {
        "view": VIEWS["loss_making"],
        "sort_by": "net_profit",
        "descending": False,
        "page": 3,
    },
}

_REGISTRY_INDEPENDENT_COLUMNS = (
    *LEDGER_COLUMNS,
    "remaining_balance",
    "net_profit",
    "days_past_due",
)


def dashboard_refresh(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output_dir: str | None = None,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    views: Mapping[str, str] = VIEWS,
) -> DataFrame:
    """Publish the ledger as CSV, register it as the ``ledger`` temp view, and return metrics for each SQL view."""
    if ledger_dir:
        accounts = read_published_ledger(spark, ledger_dir)
    else:
        output = OutputFolder(spark, output_dir)
        output.write_csv(DASHBOARD_LEDGER, build_accounts(spark, inputs, as_of))
        accounts = materialise(output.read_csv(DASHBOARD_LEDGER, ACCOUNTS))
    sql_access.register_ledger(accounts)
    return reports.quick_insights(
        {name: sql_access.query_ledger(spark, sql) for name, sql in views.items()}
    )


def dashboard_rand_ledger(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    rate: Amount = FALLBACK_RATE,
) -> DataFrame:
    """Convert a stored dollar ledger to Rand at a fixed rate and register its temp view, preserving alerts and tiers."""
    accounts = convert_ledger(
        load_materialised_accounts(spark, inputs, ledger_dir, as_of), rate
    )
    sql_access.register_ledger(accounts)
    return accounts


def dashboard_table_requests(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    rate: Amount = FALLBACK_RATE,
    requests: Mapping[str, Mapping[str, object]] = TABLE_REQUESTS,
) -> DataFrame:
    """Return one page of accounts per request, applying its SQL filter, search and sort after conversion to Rand.

    Each named request has the fields of a ``TableRequest``. A ledger already in Rand is not converted again.
    """
    accounts = ensure_rand(
        load_materialised_accounts(spark, inputs, ledger_dir, as_of), rate
    )
    pages = {
        name: browse.execute_table_request(accounts, TableRequest(**fields))
        for name, fields in requests.items()
    }
    return union_all(
        page.select(lit(name).alias("request"), "*") for name, page in pages.items()
    )


def accounts_page(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    view: str | None = None,
    search: str = "",
    sort_by: str = "remaining_balance",
    descending: bool = True,
    page: int = 3,
    page_size: int = 10,
) -> DataFrame:
    """Return one page of accounts, sorted by any column and optionally filtered by a search term."""
    pagination_args = sort_by, descending, page, page_size
    if ledger_dir or view or search or sort_by not in _REGISTRY_INDEPENDENT_COLUMNS:
        accounts = load_accounts(
            spark, inputs, as_of, view, ledger_dir=ledger_dir
        ).drop("exchange_rate_used")
        return browse.paginate_accounts(
            browse.filter_by_search_term(accounts, search), *pagination_args
        )
    # The sort order does not depend on the registry, so paginate first and join only that page's bills.
    ledger, registry = load_validated_inputs(spark, inputs, spread=False)
    page_bills = browse.paginate_accounts(
        with_bill_metrics(ledger, as_of), *pagination_args
    ).select("place", *LEDGER_COLUMNS)
    return (
        build_unified_ledger(materialise(page_bills), registry, as_of)
        .orderBy("place")
        .limit(page_size)
    )


def account_search(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    view: str | None = None,
    terms: Sequence[str] = SEARCH_TERMS,
) -> DataFrame:
    """Find the accounts in which any column contains a search term, ignoring case."""
    accounts = load_accounts(
        spark, inputs, as_of, view, ledger_dir=ledger_dir, spread=True
    )
    return browse.search_accounts(accounts.drop("exchange_rate_used"), terms)


def accounts_display_export(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output_dir: str | None = None,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    view: str | None = None,
    rate: Amount = FALLBACK_RATE,
) -> DataFrame:
    """Export the accounts with dashboard formatting: Rand amounts, uppercase flags and highlighted rows.

    ``view`` is applied after conversion to Rand.
    """
    accounts = ensure_rand(
        load_accounts(spark, inputs, as_of, ledger_dir=ledger_dir, spread=True), rate
    )
    formatted = browse.format_accounts(sql_access.apply_view(accounts, view))
    OutputFolder(spark, output_dir).write_csv("accounts_display", formatted)
    return formatted


def ledger_sql_large_alerts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    sql: str = LARGE_ALERTS,
    parameters: Mapping[str, object] = LARGE_ALERTS_PARAMETERS,
) -> DataFrame:
    """Run a user query against ``ledger`` (large alerts by default) and rank its rows by balance.

    The rank is added here because ``RANK() OVER (ORDER BY ...)`` in the query would sort all rows in one partition.
    A result that lacks ``remaining_balance`` or already has ``balance_rank`` is returned unchanged.
    """
    sql_access.register_ledger(
        load_accounts(spark, inputs, as_of, ledger_dir=ledger_dir)
    )
    result = sql_access.query_ledger(spark, sql, parameters)
    renamed, aliases = sql_access.rename_columns_by_position(result)
    if "remaining_balance" not in aliases or "balance_rank" in aliases:
        return result
    return with_rank(renamed, aliases["remaining_balance"], "balance_rank").toDF(
        *result.columns, "balance_rank"
    )


def saved_query_figures(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Run every saved query and return its summary metrics, rejecting non-query statements and invalid SQL."""
    saved_queries = load(spark, inputs, "saved_queries")
    return sql_access.compute_saved_query_metrics(
        saved_queries, load_materialised_accounts(spark, inputs, ledger_dir, as_of)
    )


def filtered_view_histogram(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return the balance histogram and alert feed for each saved query whose result has the required columns."""
    saved_queries = load(spark, inputs, "saved_queries")
    return panels.saved_query_panels(
        saved_queries, load_materialised_accounts(spark, inputs, ledger_dir, as_of)
    )


JOBS = (
    dashboard_refresh,
    dashboard_rand_ledger,
    dashboard_table_requests,
    accounts_page,
    account_search,
    accounts_display_export,
    ledger_sql_large_alerts,
    saved_query_figures,
    filtered_view_histogram,
)
