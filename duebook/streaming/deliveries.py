"""Streaming job for the delivered files in ``ledger_files``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bool_or, col, count, when
from pyspark.sql.types import DoubleType, LongType, StringType

from duebook.defaults import REPORTING_DATE
from duebook.functions.money import TOTAL_TYPE, total
from duebook.operators import ledger_files, scoring
from duebook.plans.scoring import snapshot_model
from duebook.schemas import columns
from duebook.sources.outputs import OutputFolder
from duebook.streaming.runner import (
    TriggerOptions,
    batch_cache,
    read_stream,
    run_stream,
)

RECEIPTS = columns(
    file_name=StringType(),
    status=StringType(),
    accounts=LongType(),
    scored_accounts=LongType(),
    mean_probability=DoubleType(),
    total_expected_recovery=TOTAL_TYPE,
)


def stream_new_account_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Validate and score each incoming file, write the scored records and rejected files, and return the receipts."""
    output = OutputFolder(spark, output_dir)
    model = snapshot_model(output, model_dir)
    records, rejected, receipts = map(
        output.series, ("scored_records", "rejected_files", "file_receipts")
    )

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        with batch_cache() as cache:
            ingestion = ledger_files.take_in(files_df, cache)
            scored_df = scoring.score_new_accounts(ingestion.records, model, as_of)
            records.write(batch_id, scored_df)
            rejected.write(batch_id, ingestion.rejected)
            # Write receipts last, so a receipt guarantees that the file's records or its rejection were stored.
            receipts.write(
                batch_id,
                _build_receipts(
                    ingestion.verdicts, records.read([batch_id], scored_df.schema)
                ),
            )

    # Let AQE coalesce a cached batch's shuffle partitions; otherwise a few input files produce thousands of small files.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    stream_df = read_stream(spark, data_dir, "ledger_files", pace)
    run_stream(
        stream_df,
        process_batch,
        output,
        "file_receipts",
        pace,
        settings=coalesce_settings,
    )
    return receipts.read_all(RECEIPTS)


def _build_receipts(validation_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return one receipt per file. Counts and totals are null for rejected files and zero for empty accepted files."""
    files_df = validation_df.select(
        "file_name", (col("status") == ledger_files.OK).alias("accepted")
    )
    is_accepted = bool_or("accepted")
    return (
        scored_df.unionByName(files_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            when(is_accepted, "scored").otherwise("rejected").alias("status"),
            when(is_accepted, count("record_number")).alias("accounts"),
            when(is_accepted, count(scoring.PROBABILITY)).alias("scored_accounts"),
            avg(scoring.PROBABILITY).alias("mean_probability"),
            when(is_accepted, total(scoring.EXPECTED_RECOVERY)).alias(
                "total_expected_recovery"
            ),
        )
    )


JOBS = (stream_new_account_scoring,)
