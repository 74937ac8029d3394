"""Helpers for reading a table as a stream and processing its micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.sizing import estimate_size_bytes
from duebook.schemas import INPUT_SCHEMAS
from duebook.session import temporarily
from duebook.sources.filesystem import join_path
from duebook.sources.outputs import OutputFolder, TableSeries
from duebook.sources.tables import load, reporting_file_faults

# By default Spark ignores new files that are more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for metrics adds a read to every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger interval and micro-batch size for a stream.

    Each micro-batch reads all new files, or at most ``files_per_batch``. If ``interval`` is set, e.g. ``"1 minute"``,
    the job keeps running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, trigger_options: TriggerOptions
) -> DataFrame:
    """Read a Parquet table as a stream with its declared schema. The directory must exist but may be empty."""
    # With an explicit schema a missing column would be read as nulls, so validate the existing files first.
    if estimate_size_bytes(read_stream_snapshot(spark, data_dir, table_name)):
        load(spark, data_dir, table_name)
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if trigger_options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_options.files_per_batch)
    # A glob pattern lets the path match either a single file or a directory.
    return reader.parquet(join_path(data_dir, f"{table_name}.{{parquet}}"))


def read_stream_snapshot(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read the current contents of the stream's source table as a batch DataFrame."""
    path = join_path(data_dir, f"{table_name}.parquet")
    with reporting_file_faults(path):
        return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: OutputFolder,
    checkpoint_name: str,
    trigger_options: TriggerOptions,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID until all input is processed or the query is stopped.

    ``settings`` are session config overrides that apply only to this stream.
    """
    trigger = (
        {"processingTime": trigger_options.interval}
        if trigger_options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with temporarily(output.spark, settings or {}):
        query = writer.option(
            "checkpointLocation", output.path("checkpoints", checkpoint_name)
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_rocksdb_settings(spark: SparkSession) -> dict[str, str]:
    """Return the RocksDB state store settings for large state, excluding any already set on the session."""
    return {
        name: value
        for name, value in _ROCKSDB_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }


def make_stateful_writer(series: TableSeries) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that writes each micro-batch of a stateful stream under its batch ID."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if series.has(batch_id):
            # A replayed batch must still be read, because Spark commits state only once the batch is fully consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            series.write(batch_id, batch_df)

    return write_batch


@contextmanager
def batch_cache() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that caches DataFrames until the context exits.

    Materialised tables would accumulate in a long-running stream.
    """
    with ExitStack() as stack:

        def cache(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist)
            return df.persist()

        yield cache
