"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

MONEY = pa.decimal128(18, 2)
TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
FLAG = pa.bool_()
UTC_TIMESTAMP = pa.timestamp("us", tz="UTC")

TABLE_TYPES = {
    "master_ledger": dict(
        debtor_id=LONG,
        debtor_name=TEXT,
        billing_month=pa.date32(),
        original_debt=MONEY,
        amount_paid=MONEY,
        cost_to_acquire=MONEY,
    ),
    "risk_registry": dict(debtor_id=LONG, is_blacklisted=FLAG, has_external_debts=FLAG),
    "registry_updates": dict(
        update_id=LONG,
        debtor_id=LONG,
        is_blacklisted=TEXT,
        has_external_debts=TEXT,
        reported_at=UTC_TIMESTAMP,
    ),
    "ledger_files": dict(file_name=TEXT, received_at=UTC_TIMESTAMP, csv_text=TEXT),
    "bank_debt": dict(
        id=LONG,
        expected_recovery_amount=MONEY,
        actual_recovery_amount=MONEY,
        recovery_strategy=TEXT,
    ),
    "collections": dict(
        customer_id=TEXT,
        outstanding_amount=MONEY,
        loan_amount=MONEY,
        risk_level=TEXT,
        days_past_due=INT,
        payment_status=TEXT,
        loan_type=TEXT,
        emi_amount=MONEY,
    ),
    "invoice_delay": dict(
        cust_num=TEXT,
        amount=MONEY,
        delayflag=INT,
        payment_term=INT,
        age_of_customer_months=INT,
        no_of_orders_by_customer=INT,
        days_overdue_delay=INT,
    ),
    "synthetic_banking": dict(
        customer_id=TEXT,
        outstanding_balance=MONEY,
        loan_amount=MONEY,
        days_past_due=INT,
        loan_status=TEXT,
    ),
    "questions": dict(question_id=LONG, question=TEXT),
    "rate_responses": dict(
        fetch_id=LONG, fetched_at=UTC_TIMESTAMP, http_status=INT, response_body=TEXT
    ),
    "saved_queries": dict(query_id=LONG, sql_text=TEXT),
}


def make_arrow_table(name, rows) -> pa.Table:
    """Build the named input table from tuples. Amounts may be plain numbers; dates and UTC times are ISO strings."""
    types = TABLE_TYPES[name]
    records = [
        {
            column: _coerce_value(v, types[column])
            for column, v in zip(types, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def _coerce_value(value, arrow_type):
    if value is None:
        return None
    if arrow_type == MONEY:
        return Decimal(str(value))
    if arrow_type == pa.date32():
        return date.fromisoformat(value)
    return (
        datetime.fromisoformat(value).replace(tzinfo=UTC)
        if arrow_type == UTC_TIMESTAMP
        else value
    )


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder, **tables) -> str:
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), Path(folder) / f"{name}.parquet")
    return str(folder)


def link_tables(folder, source_dir, *names) -> str:
    """Symlink the named tables from ``source_dir`` into ``folder``."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in names:
        (Path(folder) / f"{name}.parquet").symlink_to(
            Path(source_dir) / f"{name}.parquet"
        )
    return str(folder)


def read_csv_output(folder) -> list[dict]:
    """Read the records of a CSV output directory in part-file order, without Spark."""
    records = []
    for part in sorted(Path(folder).glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records.extend(csv.DictReader(csv_file))
    return records


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffled_rows(df) -> float:
    """Run the query and return the total row count across its shuffle stages."""
    df.collect()
    return sum(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)",
                explain_plan(df),
            ),
        )
    )


def collect_stage_metrics(spark, job) -> Counter:
    """Run and collect the job, then return how many rows its stages ``read`` from files and ``shuffled``."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    group_id = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job().toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    metrics = Counter()
    for stage in map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
    return metrics


def read_input_rows(data_dir, name) -> list[tuple]:
    return collect_sorted_rows(pq.read_table(Path(data_dir) / f"{name}.parquet"))


def run_sql(sql, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def collect_sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    return list(
        zip(*(column.to_pylist() for column in _to_sorted_arrow(result).columns))
    )


def _to_sorted_arrow(result) -> pa.Table:
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    sort_fields = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return arrow_table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual, expected):
    """Assert that both results contain the same multiset of rows, with a small tolerance for floats only."""
    actual = _to_sorted_arrow(actual)
    expected = _to_sorted_arrow(expected)
    assert (
        actual.shape == expected.shape
    ), f"shape {actual.shape}, expected {expected.shape}"
    for name, actual_column, expected_column in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if not actual_column.equals(expected_column):
            for i, values in enumerate(
                zip(actual_column.to_pylist(), expected_column.to_pylist())
            ):
                assert _is_close(
                    *values
                ), f"{name} differs: {collect_sorted_rows(actual[i:][:1])}, {collect_sorted_rows(expected[i:][:1])}"


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    actual_columns, expected_columns = (
        [(f.name, _normalise_type(f.type)) for f in t.schema]
        for t in (actual, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"{actual_columns}\nexpected\n{expected_columns}"
    assert_same_rows(actual, expected)


def _normalise_type(arrow_type):
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def job_name(value):
    """Return a pytest parameter ID: the job's name, or ``sql`` in place of the query text."""
    return getattr(value, "__name__", "sql")


def with_corrupt_table(folder, source_dir, name) -> str:
    """Create a data directory where the named table has a valid Parquet footer but a corrupt first page."""
    link_tables(folder, source_dir, *(other for other in TABLE_TYPES if other != name))
    content = bytearray((Path(source_dir) / f"{name}.parquet").read_bytes())
    content[4:400] = b"\xff" * 396
    (Path(folder) / f"{name}.parquet").write_bytes(content)
    return str(folder)
