"""Test that results are unchanged when tasks fail midway and are retried. The test session allows two attempts."""

import pytest
from pyspark import TaskContext

from duebook.plans import reports, reports_sql, scoring, scoring_sql
from tests.support import assert_matches_sql, job_name


def read_with_task_failures(spark, data_dir, *table_names):
    """Read the given tables with tasks that emit half a batch and then fail on their first attempt."""

    def fail_once(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise OSError("executor lost")
            yield batch

    tables = {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in table_names
    }
    return {name: df.mapInArrow(fail_once, df.schema) for name, df in tables.items()}


@pytest.mark.parametrize(
    "job, sql",
    [
        (scoring.stored_model_rankings, scoring_sql.ACCOUNT_RANKINGS_SQL),
        (reports.risk_matrix_points, reports_sql.RISK_MATRIX_POINTS_SQL),
    ],
    ids=job_name,
)
def test_task_retries_write_each_row_exactly_once(spark, small_data, job, sql):
    assert_matches_sql(
        job(
            spark,
            read_with_task_failures(
                spark, small_data, "master_ledger", "risk_registry"
            ),
        ),
        sql,
        small_data,
    )
