"""Job output storage: CSV for human-readable reports, Parquet for downstream jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from duebook.sources.filesystem import join_path, exists, glob_paths
from duebook.sources.tables import CSV_FORMAT, scan_csv
from duebook.sources.workspace import new_staging_path

log = logging.getLogger(__name__)

# Spark writes this marker once all output files are committed. Some clusters disable it, so enable it explicitly.
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_SETTINGS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class OutputFolder:
    """A job's output folder. Each output is a subfolder, ``<name>.csv`` or ``<name>.parquet``.

    Writing an output overwrites only that output's subfolder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_staging_path(spark)

    def path(self, *parts: str) -> str:
        """Return a path inside the output folder."""
        return join_path(self.root, *parts)

    def write_csv(self, name: str, df: DataFrame) -> int:
        """Write CSV files with a header and nulls as ``NA``, and return the row count. Sort order is preserved."""
        return self._write(
            name,
            "csv",
            df,
            **CSV_FORMAT,
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        )

    def read_csv(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a CSV output. All columns are strings unless a schema is given."""
        return scan_csv(self.spark, self.path(f"{name}.csv"), schema)

    def write_table(self, name: str, df: DataFrame) -> int:
        """Write a Parquet table and return the row count."""
        return self._write(name, "parquet", df)

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet output."""
        return self.spark.read.load(self.path(f"{name}.parquet"), "parquet", schema)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads from it."""
        self.write_table(name, df)
        return self.read_table(name, df.schema)

    def read(self, subfolder: str) -> DataFrame:
        """Read an output subfolder as CSV or Parquet, based on its extension."""
        name, _, file_format = subfolder.rpartition(".")
        return self.read_csv(name) if file_format == "csv" else self.read_table(name)

    def is_complete(self, subfolder: str) -> bool:
        """Return whether the subfolder has a ``_SUCCESS`` marker."""
        return exists(self.spark, self.path(subfolder, _SUCCESS_MARKER))

    def series(self, name: str) -> TableSeries:
        """Return the ``TableSeries`` stored under the given name."""
        return TableSeries(self.spark, self.path(name))

    def _write(self, name: str, file_format: str, df: DataFrame, **options) -> int:
        path = self.path(f"{name}.{file_format}")
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        observed_df.write.options(**_SUCCESS_MARKER_SETTINGS, **options).save(
            path, file_format, mode="overwrite"
        )
        log.info("wrote %d rows to %s", observation.get["rows"], path)
        return observation.get["rows"]


class TableSeries:
    """Versioned Parquet tables in one folder. Each version is a snapshot of a merged table or a streaming micro-batch.

    Readers see only committed versions, which are never overwritten. An interrupted write therefore leaves the
    previous state intact, and replaying a batch is a no-op. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the committed version numbers in ascending order, optionally only those less than ``before``."""
        markers = glob_paths(
            self.spark, join_path(self.root, "[0-9]*", _SUCCESS_MARKER)
        )
        versions = (int(marker.split("/")[-2]) for marker in markers)
        return [version for version in versions if before is None or version < before]

    def has(self, version: int) -> bool:
        """Return whether the version has been committed."""
        return exists(self.spark, join_path(self._path(version), _SUCCESS_MARKER))

    def write(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as the given version, unless that version is already committed."""
        if not self.has(version):
            df.write.options(**_SUCCESS_MARKER_SETTINGS).parquet(
                self._path(version), mode="overwrite"
            )

    def write_next(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return a DataFrame that reads from it."""
        version = max(self.numbers(), default=-1) + 1
        self.write(version, df)
        return self.read([version], df.schema)

    def read(
        self, versions: Iterable[int], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given versions. ``schema`` is required if ``versions`` may be empty."""
        return self.spark.read.load(
            [self._path(version) for version in versions], "parquet", schema
        )

    def read_all(self, schema: StructType | None = None) -> DataFrame:
        """Read all committed versions."""
        return self.read(self.numbers(), schema)

    def read_latest(
        self, schema: StructType | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest committed version, or the latest one less than ``before`` if given."""
        return self.read(self.numbers(before)[-1:], schema)

    def _path(self, version: int) -> str:
        return join_path(self.root, f"{version:010d}")
