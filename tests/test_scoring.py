import math

import pytest
from pyspark.sql.functions import col
from duebook.functions import risk
from duebook.operators.frames import constant_table
from duebook.plans import scoring, scoring_sql
from tests import sample_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    job_name,
    link_tables,
    explain_plan,
    read_csv_output,
    table,
    write_tables,
)


@pytest.mark.parametrize(
    "job, sql",
    [
        (scoring.stored_model_rankings, scoring_sql.ACCOUNT_RANKINGS_SQL),
        (scoring.priority_recovery_summary, scoring_sql.PRIORITY_SUMMARY_SQL),
        (scoring.recovery_worklist, scoring_sql.RECOVERY_WORKLIST_SQL),
        (scoring.rand_priority_shift, scoring_sql.PRIORITY_SHIFT_SQL),
    ],
    ids=job_name,
)
def test_job_matches_reference_sql(spark, any_data, job, sql):
    assert_matches_sql(job(spark, any_data), sql, any_data)


def test_priority_thresholds_are_inclusive(spark):
    probabilities_df = constant_table(
        spark, [(0.6,), (0.599,), (0.3,), (0.29,), (None,)], "p double"
    )
    labels = [
        row[0].split()[0]
        for row in probabilities_df.select(risk.collection_priority(col("p"))).collect()
    ]
    assert labels == ["High", "Medium", "Medium", "Low", "Low"]


def test_rankings_csv_is_sorted_across_part_files(
    spark, as_on_a_cluster, small_data, tmp_path
):
    rankings_df = scoring.stored_model_rankings(spark, small_data, output_dir=tmp_path)

    def get_sort_key(record):
        value = record["expected_recovery_value"]
        debtor_id = record["debtor_id"]
        return (
            math.inf if value == "NA" else -float(value),
            math.inf if debtor_id == "NA" else int(debtor_id),
        )

    sort_keys = list(
        map(get_sort_key, read_csv_output(tmp_path / "account_rankings.csv"))
    )
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == rankings_df.count()


def test_returned_rankings_are_not_recomputed(spark, odd_data):
    plan = explain_plan(scoring.stored_model_rankings(spark, odd_data))
    assert not any(
        operator in plan for operator in ("Scan parquet", "Exchange", "Window")
    )


def test_csv_and_result_preserve_nulls_duplicates_and_edge_case_names(
    spark, as_on_a_cluster, odd_data, tmp_path
):
    rankings_df = scoring.stored_model_rankings(spark, odd_data, output_dir=tmp_path)
    ledger_df = table(spark, "master_ledger", sample_tables.LEDGER)
    assert_same_rows(
        rankings_df.select("debtor_id", "debtor_name"),
        ledger_df.select("debtor_id", "debtor_name"),
    )
    csv_ranks = [
        record["recovery_rank"]
        for record in read_csv_output(tmp_path / "account_rankings.csv")
    ]
    assert csv_ranks == [
        str(row.recovery_rank or "NA") for row in rankings_df.collect()
    ]


def test_worklist_includes_all_tied_accounts(spark, tmp_path):
    ledger_rows = [(1, "a", None, debt, 0, 0) for debt in (900, 100, 100, 100, 1)]
    worklist_df = scoring.recovery_worklist(
        spark,
        write_tables(
            tmp_path, master_ledger=ledger_rows, risk_registry=[(1, True, None)]
        ),
    )
    assert sorted(row.recovery_rank for row in worklist_df.collect()) == [1, 2, 2, 2]


def test_ranking_is_skipped_without_model(spark, small_data, tmp_path, caplog):
    data_dir = link_tables(
        tmp_path / "in", small_data, "master_ledger", "risk_registry"
    )
    rankings_df = scoring.account_rankings(spark, data_dir, output_dir=tmp_path / "out")
    assert rankings_df.isEmpty() and rankings_df.columns[-1] == "recovery_rank"
    assert "skipping the ranking" in caplog.text and not (tmp_path / "out").exists()
