"""Small-file I/O and path listing on any file system Spark is configured for (local, HDFS, object stores)."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Append path segments to ``base_path``, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing content."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file by writing and renaming a temporary file, so readers never see a partial write."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was created by another writer")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
