"""Test jobs that sort the full ledger, using a production-scale range partition count. All data is synthetic."""

import re

import pytest

from duebook.operators import ranking
from duebook.plans import dashboard, scoring
from tests import sample_tables
from tests.support import (
    explain_plan,
    read_csv_output,
    collect_sorted_rows,
    write_tables,
)

ACCOUNTS, SLICES = 1200, 70


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    tables = {
        "master_ledger": [
            (n, f"name {n:04d}", "2026-01-01", 100 + n % 400, 50, 5)
            for n in range(ACCOUNTS)
        ],
        "risk_registry": [(n, False, False) for n in range(ACCOUNTS)],
        "collections": [
            (
                f"c{n}",
                10 + n * 37 % 900,
                1000 + n,
                "Low",
                n % 90,
                "Paid" if n % 3 else "Unpaid",
                "Card",
                10,
            )
            for n in range(200)
        ]
        + [
            (
                f"h{n}",
                20 + n * 7,
                900,
                "High",
                n % 50,
                "Unpaid" if n % 3 else "Paid",
                "Card",
                10,
            )
            for n in range(100)
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("sliced"), **sample_tables.EDGE_CASE_ROWS | tables
    )


@pytest.fixture(autouse=True)
def many_slices(monkeypatch):
    monkeypatch.setattr(ranking, "task_count", lambda df: SLICES)


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the row count of each DataFrame.collect() call made during the test."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        rows = original_collect(df)
        row_counts.append(len(rows))
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    return row_counts


def assert_ranked(output_dir):
    rows = read_csv_output(output_dir / "account_rankings.csv")
    values = [float(row["expected_recovery_value"]) for row in rows]
    assert len(values) == ACCOUNTS and values == sorted(values, reverse=True)
    assert [int(row["recovery_rank"]) for row in rows] == [
        values.index(value) + 1 for value in values
    ]


def test_plan_stays_small_with_thousands_of_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranking, "task_count", lambda df: 2000)
    assert (
        len(explain_plan(ranking.with_rank(spark.range(5000), "id", "rank")))
        < 2000 * 500
    )


def test_ranking_collects_only_partition_boundaries(spark, collected):
    ranked_df = ranking.with_rank(spark.range(50_000), "id", "rank")
    assert collected == [SLICES - 1]
    assert collect_sorted_rows(ranked_df) == [(n, 50_000 - n) for n in range(50_000)]


def test_ranking_with_trained_model(spark, data, tmp_path):
    scoring.account_rankings(spark, data, output_dir=tmp_path)
    assert_ranked(tmp_path)


def test_accounts_table_deep_pagination(spark, data):
    page_df = dashboard.dashboard_table_requests(
        spark, data, requests={"watch": dashboard.TABLE_REQUESTS["watch"]}
    )
    expected = [(n + 1, ACCOUNTS, n) for n in range(1000, 1010)]
    assert (
        collect_sorted_rows(page_df.select("place", "matching_rows", "debtor_id"))
        == expected
    )


@pytest.mark.parametrize(
    "first, last", [(1, 10), (1001, 1010), (1990, 2100), (4995, 5004), (5001, 5010)]
)
def test_page_plan_contains_only_nearby_boundary_keys(spark, first, last):
    df = spark.range(5000).selectExpr("format_string('name %04d', id) AS name")
    page_df = ranking.get_rows_in_range(df, [ranking.SortKey("name")], first, last)
    assert len(set(re.findall(r"name \d{4}", explain_plan(page_df)))) <= 4
    assert collect_sorted_rows(page_df) == [
        (pos, f"name {pos - 1:04d}") for pos in range(first, min(last, 5000) + 1)
    ]


def test_ranking_with_extended_model(spark, data, tmp_path, collected):
    scoring.extended_model_rankings(spark, data, output_dir=tmp_path)
    assert_ranked(tmp_path)
    assert max(collected) < ACCOUNTS


def test_ranking_with_stored_model(spark, data, tmp_path, collected):
    scoring.stored_model_rankings(spark, data, output_dir=tmp_path)
    assert_ranked(tmp_path)
    assert max(collected) < ACCOUNTS
