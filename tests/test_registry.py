import pytest

from duebook.errors import FanOutError
from duebook.operators.registry import classify_changes
from duebook.plans import registry, registry_sql
from duebook.sources.outputs import OutputFolder
from tests import sample_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_input_rows,
    job_name,
    write_tables,
)


@pytest.mark.parametrize(
    "job, sql",
    [
        (registry.registry_updates_load, registry_sql.TYPED_REPORTS_SQL),
        (registry.registry_upsert, registry_sql.MERGED_REGISTRY_SQL),
        (registry.registry_fanout_check, registry_sql.REGISTRY_FANOUT_SQL),
        (registry.registry_coverage, registry_sql.REGISTRY_COVERAGE_SQL),
        (registry.tier_migration, registry_sql.TIER_MIGRATION_SQL),
    ],
    ids=job_name,
)
def test_job_matches_reference_sql(spark, any_data, job, sql):
    assert_matches_sql(job(spark, any_data), sql, any_data)


def test_invalid_reports_are_quarantined_with_raw_values(spark, odd_data, tmp_path):
    registry.registry_updates_load(spark, odd_data, output_dir=tmp_path)
    assert [row[0] for row in read_input_rows(tmp_path, "registry_reports")] == [
        1,
        2,
        3,
        4,
        5,
        8,
        9,
        10,
    ]
    assert [
        (row[0], row[2], row[-1])
        for row in read_input_rows(tmp_path, "rejected_reports")
    ] == [
        (6, "Y", "no_debtor_id"),
        (7, "N", "no_reported_at"),
        (11, None, "no_debtor_id"),
    ]


def test_upsert_is_order_independent_and_idempotent(spark, odd_data, tmp_path):
    updates = sample_tables.REGISTRY_UPDATES
    for batch in (updates[1::3], updates[2::3], updates[::3]):
        data_dir = write_tables(
            tmp_path / "in",
            risk_registry=sample_tables.REGISTRY,
            registry_updates=batch,
        )
        merged_df = registry.registry_upsert(
            spark, data_dir, output_dir=tmp_path / "out"
        )
    assert_matches_sql(merged_df, registry_sql.MERGED_REGISTRY_SQL, odd_data)
    rerun_df = registry.registry_upsert(spark, odd_data, output_dir=tmp_path / "out")
    assert_matches_sql(rerun_df, registry_sql.MERGED_REGISTRY_SQL, odd_data)


def test_interrupted_upsert_preserves_previous_registry(spark, odd_data, tmp_path):
    original_df = registry.registry_upsert(spark, odd_data, output_dir=tmp_path)
    # Simulate an interrupted write: a data file with no completion marker.
    incomplete_dir = tmp_path / "registry" / "0000000002"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-00000.parquet").write_text("cut off")
    assert_same_rows(
        classify_changes(
            OutputFolder(spark, tmp_path).series("registry").read_latest()
        ),
        original_df,
    )
    assert_same_rows(
        registry.registry_upsert(spark, odd_data, output_dir=tmp_path), original_df
    )


def test_failed_fanout_check_raises_with_stop_on_failure(spark, odd_data, empty_data):
    assert registry.registry_fanout_check(
        spark, empty_data, stop_on_failure=True
    ).isEmpty()
    with pytest.raises(FanOutError):
        registry.registry_fanout_check(spark, odd_data, stop_on_failure=True)
