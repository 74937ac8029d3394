from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when, xxhash64

from duebook.errors import DuebookError, RejectedQueryError
from duebook.operators import browse, reports, sql_access
from duebook.operators.counting import RowCounter
from duebook.operators.frames import constant_table, union_all
from duebook.plans import dashboard, dashboard_sql, ledger, ledger_sql, reports_sql
from duebook.schemas import ACCOUNT_COLUMNS
from duebook.sources.workspace import materialise
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_input_rows,
    job_name,
    explain_plan,
    read_csv_output,
    collect_sorted_rows,
    run_sql,
    settings,
    collect_stage_metrics,
)


@pytest.fixture
def accounts(spark, odd_data):
    return ledger.load_accounts(spark, odd_data)


@pytest.mark.parametrize(
    "job, sql",
    [
        (dashboard.dashboard_refresh, dashboard_sql.DASHBOARD_FIGURES_SQL),
        (dashboard.dashboard_rand_ledger, dashboard_sql.RAND_LEDGER_SQL),
        (dashboard.dashboard_table_requests, dashboard_sql.TABLE_PAGES_SQL),
        (dashboard.accounts_page, dashboard_sql.ACCOUNTS_PAGE_SQL),
        (dashboard.account_search, dashboard_sql.ACCOUNT_SEARCH_SQL),
        (dashboard.accounts_display_export, dashboard_sql.ACCOUNTS_DISPLAY_SQL),
        (dashboard.ledger_sql_large_alerts, dashboard_sql.LARGE_ALERTS_SQL),
    ],
    ids=job_name,
)
def test_job_matches_reference_sql(spark, any_data, job, sql):
    assert_matches_sql(job(spark, any_data), sql, any_data)


def test_rand_ledger_reads_published_ledger_and_replaces_temp_view(
    spark, odd_data, tmp_path
):
    sql_access.register_ledger(
        ledger.unified_ledger_build(spark, odd_data, output_dir=tmp_path)
    )
    dashboard.dashboard_rand_ledger(spark, {}, ledger_dir=tmp_path)
    assert_matches_sql(spark.table("ledger"), dashboard_sql.RAND_LEDGER_SQL, odd_data)


def test_rejects_ledger_already_converted_to_rand(spark, odd_data, tmp_path):
    ledger.unified_ledger_in_rand(spark, odd_data, output_dir=tmp_path)
    with pytest.raises(DuebookError, match="in Rand already"):
        dashboard.dashboard_rand_ledger(spark, {}, ledger_dir=tmp_path)


def test_dashboard_reads_external_csv_ledger(spark, tmp_path):
    header = ",".join(name.title() for name in ACCOUNT_COLUMNS)
    record = "1,Ann,2025/03/01,7000,1000.5,40,TRUE,NA,5999.5,960.5,510,TRUE,Severe"
    (tmp_path / "unified_ledger.csv").write_text(f"{header}\n{record}\n")
    views = {"march": "SELECT * FROM ledger WHERE month(Billing_Month) = 3"}
    metrics_df = dashboard.dashboard_refresh(
        spark, {}, ledger_dir=tmp_path, views=views
    )
    assert collect_sorted_rows(metrics_df) == [
        ("march", 1, 1, 1, Decimal("5999.50"), Decimal("960.50"), "Severe")
    ]


def test_display_export_writes_amounts_rounded_half_up(spark, odd_data, tmp_path):
    dashboard.accounts_display_export(spark, odd_data, output_dir=tmp_path)
    records_by_name = {
        record["debtor_name"]: record
        for record in read_csv_output(tmp_path / "accounts_display.csv")
    }
    assert records_by_name["Unknown flags ☕"]["amount_paid"] == "R 4.13"
    assert records_by_name["Credit note"]["original_debt"] == "R -4,950.00"


def test_most_common_tier_breaks_ties_alphabetically(accounts):
    metrics_df = reports.quick_insights({"tied": accounts.where("debtor_id = 4")})
    assert metrics_df.first().commonest_tier == "Clear"


def test_shallow_and_deep_pages_cover_each_account_exactly_once(
    spark, as_on_a_cluster, small_data
):
    accounts = ledger.load_accounts(spark, small_data)
    pages_df = union_all(
        browse.paginate_accounts(accounts, "risk_tier", False, page, 900)
        for page in range(1, 6)
    )
    order_by = "risk_tier, debtor_id, debtor_name, billing_month, original_debt, amount_paid, cost_to_acquire"
    expected_sql = f"{ledger_sql.WITH_LEDGER} SELECT row_number() OVER (ORDER BY {order_by}) AS place, * FROM ledger"
    assert_matches_sql(pages_df, expected_sql, small_data)


def test_deep_page_boundaries_can_fall_within_duplicate_rows(accounts):
    duplicates_df = (
        accounts.where("debtor_id = 3")
        .selectExpr("*", "explode(sequence(1, 5000)) AS copy")
        .drop("copy")
    )
    page_df = browse.paginate_accounts(
        duplicates_df, "debtor_id", descending=True, page=700, page_size=3
    )
    assert [row.place for row in page_df.collect()] == [2098, 2099, 2100]


@pytest.mark.parametrize(
    "fields",
    [{}, {"search": "e"}, {"view": dashboard.VIEWS["loss_making"], "search": "0"}],
)
def test_table_request_scans_accounts_once(spark, accounts, fields):
    materialised_df = materialise(accounts.coalesce(1))
    request = browse.TableRequest(**fields)
    assert (
        collect_stage_metrics(
            spark, lambda: browse.execute_table_request(materialised_df, request)
        )["read"]
        == materialised_df.count()
    )


@pytest.mark.parametrize("page", [1, 150])
@pytest.mark.parametrize(
    "view",
    [
        "SELECT * FROM ledger",
        "SELECT * FROM ledger WHERE debtor_id IS NULL AND debtor_name IS NULL",
        "SELECT * FROM ledger WHERE debtor_id < 0",
        "SELECT * FROM ledger WHERE false",
        "SELECT * FROM ledger WHERE debtor_id = 3 LIMIT 5",
        "SELECT remaining_balance FROM ledger ORDER BY remaining_balance DESC",
        "SELECT 1 AS remaining_balance FROM ledger",
    ],
)
def test_table_request_match_count_includes_nulls_and_duplicates(
    as_on_a_cluster, accounts, view, page
):
    duplicates_df = materialise(
        accounts.selectExpr("*", "explode(sequence(1, 100)) AS copy").drop("copy")
    )
    matched_df = sql_access.apply_view(duplicates_df, view)
    actual_df = browse.execute_table_request(
        duplicates_df, browse.TableRequest(view, page=page)
    )
    expected_df = browse.paginate_accounts(
        matched_df, "remaining_balance", True, page, 10
    )
    assert_same_rows(
        actual_df,
        expected_df.select("place", lit(matched_df.count()), *matched_df.columns),
    )


def test_table_request_view_supports_duplicate_columns_and_any_type(accounts):
    view = "SELECT debtor_id, *, make_interval(0, 1) AS grace FROM ledger WHERE debtor_id = 4"
    page_df = browse.execute_table_request(accounts, browse.TableRequest(view))
    assert page_df.columns == [
        "place",
        "matching_rows",
        "debtor_id",
        *ACCOUNT_COLUMNS,
        "grace",
    ]
    assert collect_sorted_rows(page_df.select("place", "matching_rows")) == [
        (1, 2),
        (2, 2),
    ]


def test_row_counter_does_not_double_count_recomputed_rows(spark):
    counter = RowCounter(spark.range(1000, numPartitions=4))
    # A global sort evaluates its input twice: first to sample it, then to shuffle it.
    counter.rows.orderBy(desc("id")).collect()
    assert counter.total() == 1000


def test_search_terms_match_literally_within_a_single_column(accounts):
    terms = ["e\\c", "%", ".*", "nobody2026", "nobody\x012026", "ELVE", "null", "☕"]
    matched_df = browse.search_accounts(accounts, terms).select("term", "debtor_id")
    assert collect_sorted_rows(matched_df) == [("e\\c", 3), ("☕", 6)]


def test_word_search_prunes_amount_date_and_boolean_columns(accounts):
    plan = explain_plan(
        browse.filter_by_search_term(materialise(accounts), "Watch").select("debtor_id")
    )
    assert (
        "ReadSchema: struct<debtor_id:bigint,debtor_name:string,risk_tier:string>"
        in plan
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_search_matches_numbers_dates_and_booleans_cast_to_string(spark, ansi):
    values = "(-7, 0.00000001, DATE'+12026-01-05', true, 1e20), (12, -77.7, DATE'2026-02-01', false, double('nan'))"
    df = spark.sql(
        f"SELECT * FROM VALUES {values}, {values}, (NULL, NULL, NULL, NULL, NULL)"
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        string_rows = df.select(
            *(col(name).cast("string") for name in df.columns)
        ).collect()
        for term in (
            "-7",
            "77.7",
            "E-8",
            "+120",
            "02-01",
            "TRUE",
            "als",
            "NaN",
            "watch",
        ):
            expected = sum(
                any(term.lower() in (text or "").lower() for text in row)
                for row in string_rows
            )
            assert browse.filter_by_search_term(df, term).count() == expected, term
    assert browse.filter_by_search_term(df.select("col1"), "watch").isEmpty()


# Synthetic examples of unsafe and invalid SQL.
@pytest.mark.parametrize(
    "sql",
    [
        None,
        " ",
        "-- nothing",
        "DROP VIEW ledger",
        "RESET",
        "SET spark.sql.ansi.enabled = false",
        "CACHE TABLE ledger",
        "CREATE OR REPLACE TEMP VIEW ledger AS SELECT 1",
        "SELECT 1; DROP VIEW ledger",
        "SELECT 1) UNION (SELECT 2",
        "WITH x AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING csv SELECT * FROM x",
        "EXECUTE IMMEDIATE 'DROP VIEW ledger'",
        "BEGIN DROP VIEW ledger; END",
        "SELECT TRANSFORM(debtor_id) USING /* a */ 'mkdir {folder}' FROM ledger",
        "SELECT java_method('java.lang.System', 'getProperty', 'user.name')",
        "SELECT 1 AS `'`, reflect('java.lang.System', 'getProperty', 'user.name'), 2 AS `'`",
        "SELECT IDENTIFIER('try_' || 'reflect')('java.lang.System', 'getProperty', 'user.name')",
        "WITH x AS (SELECT reflect('java.lang.Math', 'random') AS r) SELECT * FROM ledger WHERE '1' IN (FROM x)",
        "SELECT (SELECT max(reflect('java.lang.Math', 'random')) FROM ledger)",
        "SELECT credit_score FROM ledger",
    ],
)
def test_rejects_unsafe_or_invalid_sql_without_side_effects(
    spark, accounts, tmp_path, sql
):
    sql_access.register_ledger(accounts)
    with pytest.raises(RejectedQueryError):
        sql_access.query_ledger(spark, sql and sql.format(folder=tmp_path / "made"))
    assert spark.table("ledger").columns == accounts.columns
    assert not (tmp_path / "made").exists()


def test_bound_parameters_prevent_sql_injection(spark, odd_data):
    sql = "SELECT debtor_id FROM ledger WHERE debtor_name IN (:name, 'using ''reflect(x)''')"
    assert (
        dashboard.ledger_sql_large_alerts(
            spark, odd_data, sql=sql, parameters={"name": "Huge"}
        ).count()
        == 1
    )
    assert dashboard.ledger_sql_large_alerts(
        spark, odd_data, sql=sql, parameters={"name": "') OR ('1'='1"}
    ).isEmpty()


def test_aqe_splits_skewed_key_in_join_with_grouped_subquery(spark, as_on_a_cluster):
    skewed_key = when(col("id") % 2 == 0, 7).otherwise(col("id")).alias("debtor_id")
    sql_access.register_ledger(
        spark.range(40_000, numPartitions=8).select(
            skewed_key, xxhash64("id").alias("noise")
        )
    )
    sql = "SELECT * FROM ledger WHERE debtor_id IN (SELECT debtor_id FROM ledger GROUP BY 1 HAVING count(*) > 1)"
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
    }

    def count_rows_per_partition(df):
        return Counter(
            df.select("noise", spark_partition_id()).toArrow()[1].to_pylist()
        ).values()

    with settings(spark, skew_join_conf):
        assert list(count_rows_per_partition(spark.sql(sql))) == [20_001]
        hinted_counts = count_rows_per_partition(sql_access.query_ledger(spark, sql))
    assert sum(hinted_counts) == 20_001 and max(hinted_counts) < 6000


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT 'in (select x' AS text -- in (select y",
        "SELECT * FROM ledger WHERE debtor_id NOT IN (select DISTINCT debtor_id FROM ledger WHERE critical_alert)",
        "SELECT * FROM ledger a WHERE net_profit IN (SELECT max(net_profit) FROM ledger WHERE debtor_id = a.debtor_id)",
        "SELECT debtor_id IN (SELECT\ndebtor_id FROM ledger ORDER BY 1 DESC LIMIT 2) AS late FROM ledger",
    ],
)
def test_subquery_rewrite_preserves_query_semantics(spark, accounts, sql):
    sql_access.register_ledger(accounts)
    assert_same_rows(sql_access.query_ledger(spark, sql), spark.sql(sql))


def compute_metrics_in_duckdb(sql, accounts):
    with duckdb.connect() as connection:
        connection.register("ledger", accounts)
        try:
            if [
                statement.type.name
                for statement in connection.extract_statements(sql or "")
            ] != ["SELECT"]:
                return ("refused", None, None, None, None)
            result = connection.sql(sql)
            rows = [
                dict(zip(map(str.lower, result.columns), row))
                for row in result.fetchall()
            ]
        except duckdb.Error:
            return ("refused", None, None, None, None)
        columns = [name.lower() for name in result.columns]
    sum_columns = ("critical_alert", "remaining_balance", "net_profit")
    return (
        "ok",
        len(rows),
        *(
            sum(row[name] or 0 for row in rows) if name in columns else None
            for name in sum_columns
        ),
    )


def test_saved_query_metrics_match_duckdb(spark, any_data):
    accounts = run_sql(ledger_sql.UNIFIED_LEDGER_SQL, any_data)
    expected = [
        (query_id, *compute_metrics_in_duckdb(sql, accounts))
        for query_id, sql in read_input_rows(any_data, "saved_queries")
    ]
    assert (
        collect_sorted_rows(dashboard.saved_query_figures(spark, any_data)) == expected
    )
    assert_same_rows(spark.table("ledger"), accounts)


def test_runtime_failure_rejects_only_the_failing_query(spark, accounts):
    saved_queries = [
        (1, "SELECT (SELECT net_profit FROM ledger) AS net_profit"),
        (2, "SELECT remaining_balance / 0 AS remaining_balance FROM ledger"),
        (3, "SELECT 1.5 AS net_profit, 2 AS net_profit"),
        (4, "SELECT CAST(debtor_name AS BIGINT) AS debtor_id FROM ledger"),
        (
            5,
            "SELECT debtor_id FROM ledger UNION ALL SELECT CAST(debtor_name AS BIGINT) FROM ledger",
        ),
        (6, "SELECT coalesce(CAST(debtor_name AS BIGINT), 0) FROM ledger"),
        (
            7,
            "SELECT map(1, net_profit), 2 AS net_profit FROM IDENTIFIER('ledger') WHERE debtor_id = 3",
        ),
    ]
    metrics_df = sql_access.compute_saved_query_metrics(
        constant_table(spark, saved_queries, "query_id long, sql_text string"), accounts
    )
    assert [(row[1], row[5]) for row in collect_sorted_rows(metrics_df)] == [
        ("refused", None),
        ("refused", None),
        ("ok", Decimal("1.5")),
        *[("refused", None)] * 3,
        ("ok", 2),
    ]


def test_user_query_supports_arbitrary_column_names(spark, odd_data):
    def run_query(columns):
        sql = f"SELECT {columns} FROM ledger WHERE debtor_id = 4"
        return dashboard.ledger_sql_large_alerts(spark, odd_data, sql=sql)

    ranked_df = run_query(
        "remaining_balance, remaining_balance * 16.5, Remaining_Balance"
    )
    assert [tuple(row) for row in ranked_df.collect()] == [
        (9000, 148_500, 9000, 1),
        (0, 0, 0, 2),
    ]
    assert run_query("remaining_balance, 7 AS Balance_Rank").columns == [
        "remaining_balance",
        "Balance_Rank",
    ]


def test_page_supports_search_and_export_filters_on_rand_amounts(spark, odd_data):
    page_df = dashboard.accounts_page(
        spark, odd_data, search="SEVER", page=2, page_size=3
    )
    assert [
        (row.place, row.debtor_id, row.debtor_name) for row in page_df.collect()
    ] == [(4, 2, None)]
    view = "SELECT * FROM ledger WHERE remaining_balance = 3300"
    assert (
        dashboard.accounts_display_export(spark, odd_data, view=view)
        .first()
        .remaining_balance
        == "R 3,300.00"
    )


def test_dashboard_views_do_not_rescan_csv(spark, odd_data):
    assert "Scan csv" not in explain_plan(dashboard.dashboard_refresh(spark, odd_data))


def test_saved_query_panels_match_duckdb_reports(spark, any_data):
    accounts, expected = run_sql(ledger_sql.UNIFIED_LEDGER_SQL, any_data), []
    for query_id, sql in read_input_rows(any_data, "saved_queries"):
        if compute_metrics_in_duckdb(sql, accounts)[0] == "ok":
            expected += [
                (query_id, *row) for row in compute_panels_in_duckdb(sql, accounts)
            ]
    actual = collect_sorted_rows(dashboard.filtered_view_histogram(spark, any_data))
    assert actual == [
        (*row[:4], *map(pytest.approx, row[4:6]), *row[6:]) for row in sorted(expected)
    ]


def compute_panels_in_duckdb(sql, accounts):
    with duckdb.connect() as connection:
        view = connection.register("ledger", accounts).sql(sql).arrow().read_all()
        connection.register("ledger", view)

        def run_report(sql, *required_columns):
            has_columns = {
                "remaining_balance",
                "critical_alert",
                *required_columns,
            } <= set(map(str.lower, view.column_names))
            report_sql = sql.replace(ledger_sql.WITH_LEDGER, "WITH _ AS (SELECT 1)")
            return connection.sql(report_sql).fetchall() if has_columns else []

        bins = run_report(reports_sql.BALANCE_HISTOGRAM_SQL)
        alerts = run_report(
            reports_sql.ALERT_FEED_SQL, "debtor_id", "debtor_name", "days_past_due"
        )
    feed = [
        ("alert_feed", rank, "Critical Alert", None, None, None, *account)
        for rank, *account in alerts
    ]
    return [("histogram", *bin_row, *[None] * 6) for bin_row in bins] + feed
