"""Helpers for running this package's batch functions in Spark's Python workers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import duebook
from duebook.llm.texts import iter_chunks
from duebook.sources.filesystem import join_path, resolve_hadoop_path
from duebook.sources.workspace import new_staging_path


def apply_text_udf(
    func: Callable[[pa.LargeStringArray], pa.Array],
    return_type: str,
    text_col: str | Column = "text",
) -> Column:
    """Apply ``func`` to chunks of whole texts as an Arrow UDF of ``return_type``. Nulls are passed as empty strings."""
    distribute_library(SparkSession.active())

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    return apply_in_chunks(text_col)


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed. It is sent once per application."""
    _add_library_archive(spark.sparkContext)


@cache
def _add_library_archive(context: SparkContext) -> None:
    package_dir = Path(duebook.__file__).parent
    if not package_dir.is_dir():
        # Imported from an archive passed to spark-submit, which the executors already have.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    location = join_path(new_staging_path(spark), "duebook-sources.zip")
    filesystem, path = resolve_hadoop_path(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    filesystem.deleteOnExit(path.getParent())
    context.addPyFile(location)
