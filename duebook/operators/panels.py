"""Build the dashboard's histogram and alert feed from the results of users' saved SQL queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from duebook.functions.money import TOTAL_TYPE
from duebook.operators import charts, reports
from duebook.operators.sql_access import (
    rename_columns_by_position,
    map_saved_queries,
    collect_query_metrics,
)

_HISTOGRAM_COLUMNS = {"remaining_balance", "critical_alert"}
_FEED_COLUMNS = {*_HISTOGRAM_COLUMNS, "debtor_id", "debtor_name", "days_past_due"}


def saved_query_panels(saved_queries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return ``histogram`` and ``alert_feed`` rows for each saved query whose result has that panel's columns.

    The bins span the balance range of each result. A rejected query or an empty result produces no rows.
    """

    def compute_min_max(column: str) -> Column:
        return struct(
            F.min(col(column).cast(TOTAL_TYPE)), F.max(col(column).cast(TOTAL_TYPE))
        )

    def build_panel_rows(result: DataFrame) -> list[tuple]:
        renamed_df, columns = rename_columns_by_position(result)
        if not _HISTOGRAM_COLUMNS <= columns.keys():
            return []
        _, balance_range = collect_query_metrics(
            result, {"remaining_balance": compute_min_max}
        )
        types = {
            name: accounts.schema[name].dataType
            for name in _FEED_COLUMNS & columns.keys()
        }
        panel_df = renamed_df.select(
            *(
                col(columns[name]).cast(dtype).alias(name)
                for name, dtype in types.items()
            )
        )
        bins = (
            charts.balance_histogram(panel_df, span=balance_range).collect()
            if balance_range[0] is not None
            else []
        )
        alerts = (
            reports.alert_feed(panel_df).collect()
            if _FEED_COLUMNS <= columns.keys()
            else []
        )
        return [("histogram", *bin_row, *[None] * 6) for bin_row in bins] + [
            ("alert_feed", position, charts.ALERT_STATUS, None, None, None, *account)
            for position, *account in alerts
        ]

    schema = (
        "panel string, position int, status string, bin_low double, bin_high double, accounts bigint, "
        "debtor_id bigint, debtor_name string, days_past_due int, "
        f"remaining_balance {dict(accounts.dtypes)['remaining_balance']}, needs_review boolean, description string"
    )
    return map_saved_queries(saved_queries, accounts, build_panel_rows, schema)
