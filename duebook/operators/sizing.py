"""Size-based broadcast and partitioning heuristics. They use Spark's plan statistics and do not trigger a job."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

MEGABYTE = 1 << 20
# Typical Parquet row group size. Files can be split only at row group boundaries.
ROW_GROUP_BYTES = 128 * MEGABYTE
# Target compressed input size per task, once every core has a task.
BYTES_PER_TASK = 8 * MEGABYTE


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for file scans but far too high after a join."""
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``, so that Spark will broadcast it."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalesces small partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame) -> int:
    """Size a shuffle that must not be coalesced: ``get_shuffle_partitions`` partitions, or fewer for small inputs."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        _plan_size_bytes(leaves.apply(index)) for index in range(leaves.size())
    )
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, input_bytes // BYTES_PER_TASK),
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if its files and row groups would occupy fewer than half the cores.

    This is worthwhile only before work that costs more per row than the shuffle, such as writing text.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_row_groups = (
        MEGABYTE < estimate_size_bytes(df) < ROW_GROUP_BYTES * cores / 2
    )
    return (
        df.repartition(cores)
        if has_few_row_groups and len(df.inputFiles()) < cores / 2
        else df
    )


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
