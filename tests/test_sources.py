import csv
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from duebook.errors import DuebookError, SchemaError, UnreadableSourceError
from duebook.operators.sizing import task_count, ensure_parallelism
from duebook.plans import ledger, ledger_sql
from duebook.schemas import MASTER_LEDGER
from duebook.sources import workspace
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import read_table
from tests import sample_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    settings,
    table,
    write_tables,
)


def write_csv(path, header, rows):
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])


def test_schema_error_lists_all_missing_columns(spark):
    with pytest.raises(SchemaError) as exc_info:
        read_table(
            spark, table(spark, "invoice_delay", []), MASTER_LEDGER, "new accounts"
        )
    assert exc_info.value.missing == MASTER_LEDGER.names
    assert str(exc_info.value).startswith(
        "new accounts lacks columns: debtor_id, debtor_name"
    )


def test_schema_error_lists_all_type_mismatches_unless_columns_are_missing(spark):
    ledger_df = table(spark, "master_ledger", []).withColumns(
        {"debtor_id": lit("7"), "billing_month": lit(1)}
    )
    with pytest.raises(SchemaError, match="expected bigint, found string") as exc_info:
        read_table(spark, ledger_df, MASTER_LEDGER, "ledger")
    assert list(exc_info.value.mistyped) == ["debtor_id", "billing_month"]
    with pytest.raises(SchemaError, match="lacks columns: amount_paid$"):
        read_table(spark, ledger_df.drop("amount_paid"), MASTER_LEDGER, "ledger")


def test_read_table_coerces_numeric_types_and_drops_extra_columns(spark):
    overrides = {
        "debtor_id": lit(7.0),
        "original_debt": lit(12),
        "amount_paid": lit(float("nan")),
        "x": lit(1),
    }
    ledger_df = read_table(
        spark,
        table(spark, "master_ledger", sample_tables.LEDGER).withColumns(overrides),
        MASTER_LEDGER,
        "",
    )
    assert ledger_df.schema.simpleString() == MASTER_LEDGER.simpleString()
    assert ledger_df.select("debtor_id", "original_debt", "amount_paid").first() == (
        7,
        Decimal(12),
        None,
    )


def test_csv_and_parquet_inputs_produce_same_ledger(spark, tmp_path):
    ledger_rows = [row for row in sample_tables.LEDGER if row[1] not in ("", "NA")]
    header = sample_tables.HEADER.split(",")
    write_csv(
        tmp_path / "master_ledger.csv",
        [*header[::-1], "Extra"],
        [[*row[::-1], "x"] for row in ledger_rows],
    )
    registry_rows = [
        ["NA" if value is None else str(value).upper() for value in row]
        for row in sample_tables.REGISTRY
    ]
    write_csv(
        tmp_path / "risk_registry.csv",
        ["Debtor_ID", "Is_Blacklisted", "Has_External_Debts"],
        registry_rows,
    )
    tables_dir = write_tables(
        tmp_path / "tables",
        master_ledger=ledger_rows,
        risk_registry=sample_tables.REGISTRY,
    )
    assert_matches_sql(
        ledger.unified_ledger_build(spark, tmp_path),
        ledger_sql.UNIFIED_LEDGER_SQL,
        tables_dir,
    )


def test_schema_error_lists_columns_with_unparseable_csv_values(spark, tmp_path):
    # Synthetic rows with deliberately malformed values.
    rows = [
        ["1.0", "Ann", "1250", "lots", "1e3", " 5 "],
        ["2", "Bo", "2026-02-30", "NA", "", "5"],
    ]
    write_csv(tmp_path / "bills.csv", sample_tables.HEADER.split(","), rows)
    with pytest.raises(SchemaError, match="expected date, found 2 other") as exc_info:
        read_table(spark, tmp_path / "bills.csv", MASTER_LEDGER, "ledger")
    assert list(exc_info.value.mistyped) == ["billing_month", "original_debt"]


def test_csv_output_round_trip(spark, tmp_path):
    ledger_df = table(
        spark, "master_ledger", [row for row in sample_tables.LEDGER if row[1] != "NA"]
    )
    output = OutputFolder(spark, tmp_path)
    assert output.write_csv("bills", ledger_df) == ledger_df.count()
    assert_same_rows(output.read_csv("bills", ledger_df.schema), ledger_df)


def test_writing_output_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    output = OutputFolder(spark, tmp_path)
    for num_rows in (5, 0):
        assert output.store("numbers", spark.range(num_rows)).count() == num_rows
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_series_exposes_only_committed_writes_and_never_overwrites_them(
    spark, tmp_path
):
    series = OutputFolder(spark, tmp_path).series("numbers")
    assert series.read_all(spark.range(0).schema).count() == 0
    series.write(0, spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        series.write(
            1,
            spark.range(100, numPartitions=4).select(
                expr("if(id < 99, id, raise_error('stopped')) id")
            ),
        )
    assert series.numbers() == [0]
    series.write(0, spark.range(50))
    assert series.write_next(spark.range(4)).count() == 4
    assert (
        series.read_latest().count(),
        series.read_latest(before=1).count(),
        series.read_all().count(),
    ) == (4, 3, 7)


def make_fake_session(master, checkpoint_dir=None):
    """Create a SparkSession stub for testing cluster settings without a cluster."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        sparkContext=context, conf={workspace.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(workspace.CHECKPOINT_SETTING) in OutputFolder(spark).root
    assert (
        workspace.get_checkpoint_dir(make_fake_session("yarn", "hdfs:///shared/work"))
        == "hdfs:///shared/work"
    )


def test_materialised_table_survives_shuffle_cleanup_and_preserves_session_conf(spark):
    original_conf = spark.conf.getAll
    materialised_df = workspace.materialise(
        spark.range(100).selectExpr("id % 7").distinct()
    )
    assert (
        materialised_df.count() == materialised_df.count() == 7
        and spark.conf.getAll == original_conf
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert workspace.get_checkpoint_dir(make_fake_session("local[2]"))
    with pytest.raises(DuebookError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_fake_session("yarn"))


def test_inputs_can_be_specified_per_table(spark, odd_data):
    inputs = {"master_ledger": table(spark, "master_ledger", sample_tables.LEDGER)}
    with pytest.raises(
        UnreadableSourceError, match="no source is given for risk_registry"
    ):
        ledger.critical_accounts(spark, inputs)
    inputs["risk_registry"] = f"{odd_data}/risk_registry.parquet"
    assert_matches_sql(
        ledger.critical_accounts(spark, inputs),
        ledger_sql.CRITICAL_ACCOUNTS_SQL,
        odd_data,
    )


def test_only_large_inputs_with_few_files_are_repartitioned(spark, tmp_path):
    def is_repartitioned(num_rows, num_files):
        path = str(tmp_path / f"{num_rows}-{num_files}")
        spark.range(num_rows, numPartitions=num_files).select(
            xxhash64("id").alias("noise")
        ).write.parquet(path)
        return "Exchange" in explain_plan(ensure_parallelism(spark.read.parquet(path)))

    assert [
        is_repartitioned(300_000, 1),
        is_repartitioned(300_000, 8),
        is_repartitioned(10, 1),
    ] == [True, False, False]


def test_task_count_uses_input_sizes_instead_of_join_estimate(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        task_counts = [
            task_count(spark.range(n).join(spark.range(n), "id"))
            for n in (10**5, 2**26, 10**12)
        ]
    assert task_counts == [8, 128, 5000]
