from decimal import Decimal

import pytest

from duebook.operators.histories import MAPPINGS, InvoiceMapping, LoanMapping
from duebook.plans import histories, histories_sql
from duebook.plans.histories import (
    HistorySource,
    summarise_source_status,
    union_sources,
)
from duebook.schemas import MODELING_DATA
from tests import sample_tables
from tests.support import (
    assert_matches_sql,
    job_name,
    collect_sorted_rows,
    table,
    with_corrupt_table,
)


@pytest.mark.parametrize(
    "job, sql",
    [
        (histories.modeling_data_build, histories_sql.MODELING_DATA_SQL),
        (histories.loan_source_mapping, histories_sql.LOAN_SOURCE_MAPPING_SQL),
        (histories.training_data_checks, histories_sql.TRAINING_DATA_CHECKS_SQL),
        (histories.duplicate_record_keys, histories_sql.DUPLICATE_RECORD_KEYS_SQL),
        (histories.duplicate_record_rows, histories_sql.DUPLICATE_RECORD_ROWS_SQL),
        (histories.feature_missing_counts, histories_sql.FEATURE_MISSING_COUNTS_SQL),
        (histories.label_balance, histories_sql.LABEL_BALANCE_SQL),
        (histories.source_counts, histories_sql.SOURCE_COUNTS_SQL),
    ],
    ids=job_name,
)
def test_job_matches_reference_sql(spark, any_data, job, sql):
    assert_matches_sql(job(spark, any_data), sql, any_data)


def test_data_quality_issues_log_warnings_without_raising(
    spark, odd_data, empty_data, caplog
):
    histories.modeling_data_build(spark, odd_data)
    assert (
        "duplicate_rows with 16" in caplog.text
        and "negative_balance with 2" in caplog.text
    )
    assert "no_rows" not in caplog.text
    histories.modeling_data_build(spark, empty_data)
    assert "no_rows" in caplog.text


def test_maps_csv_source_with_custom_column_names(spark, tmp_path):
    (tmp_path / "lender.csv").write_text(
        "No,Still owed,Lent.USD,Late,State\n7,50,200,3,Done\n8,5,0,NA,Open\n"
    )
    mapping = LoanMapping(
        "No",
        "Still owed",
        "Lent.USD",
        "Late",
        "State",
        ("Done", "Settled"),
        risk_level=None,
    )
    assert collect_sorted_rows(
        histories.loan_source_mapping(spark, tmp_path, name="lender", mapping=mapping)
    ) == [
        ("lender", "7", 1, Decimal(50), 0.25, 3, None),
        ("lender", "8", 0, Decimal(5), 5.0, None, None),
    ]


def test_skips_invalid_sources_and_logs_cause(spark, tmp_path, caplog):
    invoices_df = table(spark, "invoice_delay", sample_tables.INVOICES)
    invoices_df.write.parquet(str(tmp_path / "damaged"))
    # Add a deliberately corrupt part file alongside the valid ones.
    (tmp_path / "damaged" / "part-99999.parquet").write_text("not Parquet at all")
    unlabelled_df = table(spark, "collections", sample_tables.COLLECTIONS).drop(
        "payment_status"
    )
    sources = [
        HistorySource("unlabelled", unlabelled_df, MAPPINGS["collections"]),
        HistorySource("damaged", str(tmp_path / "damaged"), InvoiceMapping()),
        HistorySource("misshapen", invoices_df.drop("amount"), InvoiceMapping()),
        HistorySource("absent", str(tmp_path / "nowhere.csv"), InvoiceMapping()),
    ]
    statuses = collect_sorted_rows(
        summarise_source_status(union_sources(spark, sources))
    )
    assert statuses[3] == ("unlabelled", "loaded", 9, 0, Decimal(9530), None)
    for (source, *summary, warning), cause in zip(
        statuses, ["nowhere.csv", "part-99999", "lacks columns: amount"]
    ):
        assert summary == ["skipped", 0, 0, 0]
        assert source in warning and cause in warning and warning in caplog.text


def test_skips_source_with_corrupt_parquet_page(spark, small_data, tmp_path, caplog):
    df = histories.modeling_data_build(
        spark, with_corrupt_table(tmp_path, small_data, "invoice_delay")
    )
    assert {row.source for row in df.collect()} == {"bank_debt", "collections"}
    assert "skipped history invoice_delay" in caplog.text


def test_no_valid_sources_returns_empty_dataframe_with_schema(spark, tmp_path):
    df = histories.modeling_data_build(spark, tmp_path)
    assert df.schema == MODELING_DATA and df.isEmpty()


def test_profile_covers_every_column(spark, odd_data):
    profile = collect_sorted_rows(histories.history_profile(spark, odd_data))
    assert len(profile) == 4 + 8 + 7 + 5
    assert profile[1] == (
        "bank_debt",
        2,
        "expected_recovery_amount",
        "decimal(18,2)",
        15,
        2,
        "500.00",
        "3050.00",
    )


def test_profile_infers_csv_column_types(spark, tmp_path):
    (tmp_path / "new.csv").write_text(
        "Loan.No,Opened,Note\n10,2026-01-31,NA\n9,2025-12-01,NA\n"
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            histories.history_profile(spark, tmp_path, names=["new"])
        )
    ] == [
        ("Loan.No", "int", 2, 0, "9", "10"),
        ("Opened", "date", 2, 0, "2025-12-01", "2026-01-31"),
        ("Note", "string", 2, 2, None, None),
    ]
