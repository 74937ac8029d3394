"""Input readers for Parquet tables, CSV files with headers, DataFrames and drop folders."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StructType

from duebook.defaults import MISSING
from duebook.errors import UnreadableSourceError
from duebook.functions.text import named
from duebook.schemas import INPUT_SCHEMAS
from duebook.sources.filesystem import join_path, exists
from duebook.sources.validation import conform_table, conform_text
from duebook.sources.workspace import materialise_with_count

# A path, or a DataFrame supplied by the caller, such as ``spark.table("finance.ledger")``.
Source = str | DataFrame
# A folder of tables, or a mapping from table name to source.
Inputs = str | Mapping[str, Source]

CSV_SUFFIXES = (".csv", ".csv.gz")
CSV_FORMAT = {
    "header": True,
    "nullValue": MISSING,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's error conditions for a missing, empty or corrupt input.
_FILE_ERROR_PATTERN = re.compile(
    r"\[(PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|CANNOT_READ_FILE_FOOTER|FAILED_READ_FILE).*"
)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer: bool = False,
) -> DataFrame:
    """Read CSV files with headers using an explicit, inferred or all-string schema. Empty and ``NA`` values are null.

    Multiline CSV is not splittable, so large inputs should be spread across many files. A header mismatch
    between files fails the read instead of loading values into the wrong columns.
    """
    reader = spark.read.options(
        **CSV_FORMAT, multiLine=True, enforceSchema=False, inferSchema=infer
    )
    return reader.csv(str(path), schema=schema)


def read_table(
    spark: SparkSession, source: Source | None, schema: StructType, name: str
) -> DataFrame:
    """Read a source and conform it to the schema. Raises ``SchemaError`` or ``UnreadableSourceError``."""
    if source is None:
        raise UnreadableSourceError(f"no source is given for {name}")
    if isinstance(source, DataFrame):
        return conform_table(source, schema, name)
    with reporting_file_faults(source):
        if is_csv(source):
            return conform_text(scan_csv(spark, source), schema, name)
        return conform_table(spark.read.parquet(str(source)), schema, name)


def read_and_verify_table(
    spark: SparkSession, source: Source | None, schema: StructType, name: str
) -> tuple[DataFrame, int]:
    """Return the ``read_table`` result and its row count, decoding every value to fail fast on corrupt data.

    CSV input is also staged so that later passes do not have to parse it again.
    """
    df = read_table(spark, source, schema, name)
    with reporting_file_faults(source):
        if not isinstance(source, DataFrame) and is_csv(source):
            return materialise_with_count(df)
        return df, df.agg(count("*"), F.max(F.hash(*map(named, df.columns)))).first()[0]


def read_unchecked(spark: SparkSession, source: Source) -> DataFrame:
    """Read all columns of a source whose schema is not yet known, without validation."""
    if isinstance(source, DataFrame):
        return source
    with reporting_file_faults(source):
        return (
            scan_csv(spark, source, infer=True)
            if is_csv(source)
            else spark.read.parquet(str(source))
        )


@contextmanager
def reporting_file_faults(source: Source) -> Iterator[None]:
    """Re-raise Spark errors for missing or corrupt files as ``UnreadableSourceError``.

    Other errors, such as cluster failures, propagate unchanged so that callers do not skip a valid source.
    """
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        error_match = _FILE_ERROR_PATTERN.search(str(error))
        if error_match is None:
            raise
        raise UnreadableSourceError(
            f"cannot read {source}: {error_match[0]}"
        ) from error


def is_csv(path: str) -> bool:
    """Return whether a file or folder path has a CSV extension. All other paths are treated as Parquet."""
    return str(path).rstrip("/").lower().endswith(CSV_SUFFIXES)


def locate_table(spark: SparkSession, inputs: Inputs, name: str) -> Source | None:
    """Resolve a table's source. For an input folder, use ``<name>.parquet`` unless only a CSV copy exists."""
    if isinstance(inputs, Mapping):
        return inputs.get(name)
    paths = [join_path(inputs, name + suffix) for suffix in (".parquet", *CSV_SUFFIXES)]
    return next((path for path in paths if exists(spark, path)), paths[0])


def load(
    spark: SparkSession, inputs: Inputs, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read and validate the named table, by default against its schema in ``INPUT_SCHEMAS``."""
    return read_table(
        spark, locate_table(spark, inputs, name), schema or INPUT_SCHEMAS[name], name
    )


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of delivered ``*.csv`` files as a ``ledger_files`` table, one row per file."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(str(folder))
    )
    content_df = files_df.select(
        _extract_file_name("_metadata.file_path"),
        col("modificationTime").alias("received_at"),
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
    )
    # Spark lists empty files but returns no rows for them. Add them back so that they are validated too.
    uris = pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
    file_names_df = spark.createDataFrame(uris).select(_extract_file_name("uri"))
    return content_df.unionByName(
        file_names_df.join(content_df, "file_name", "anti"), allowMissingColumns=True
    )


def _extract_file_name(uri_col: str) -> Column:
    encoded_name = replace(substring_index(uri_col, "/", -1), lit("+"), lit("%2B"))
    return url_decode(encoded_name).alias("file_name")
