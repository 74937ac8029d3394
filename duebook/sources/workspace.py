"""Intermediate data, kept in the shared folder named by ``spark.checkpoint.dir`` so that it outlives executors."""

from __future__ import annotations

import tempfile
from functools import cache
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from duebook.errors import DuebookError
from duebook.session import temporarily
from duebook.sources.filesystem import join_path, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Without this, shuffle files stay on the executors until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. The setting is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise DuebookError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(_get_local_temp_dir().name)
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(get_checkpoint_dir(spark), f"duebook-{uuid4().hex}")


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame as a Parquet table that is deleted when the application exits.

    Downstream reads benefit from column pruning, and Spark plans joins using the table's actual size. Upstream
    shuffle files are no longer needed, so their disk space is freed immediately.
    """
    spark = rows.sparkSession
    staging_path = new_staging_path(spark)
    with temporarily(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(staging_path, mode="errorifexists")
    filesystem, hadoop_path = resolve_hadoop_path(spark, staging_path)
    filesystem.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(staging_path)


def materialise_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialise``, but also return the row count observed during the write."""
    observation = Observation()
    materialised_df = materialise(rows.observe(observation, count("*").alias("rows")))
    return materialised_df, observation.get["rows"]


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame. Intended for results that are read in full.

    Unlike ``materialise``, this preserves partitioning, order and estimated size, and supports any column name or type.
    """
    get_checkpoint_dir(rows.sparkSession)
    with temporarily(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        # A DataFrame captures this setting when it is created, not when it is executed.
        return rows.select("*").checkpoint()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="duebook-", ignore_cleanup_errors=True)
