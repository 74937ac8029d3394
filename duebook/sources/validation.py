"""Schema validation for inputs, reporting all violations in a single error."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnan, regexp_replace, translate, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from duebook.errors import SchemaError
from duebook.functions.text import named, trim_to_null

log = logging.getLogger(__name__)

# Types in the same family are treated as compatible.
_TYPE_FAMILIES = (NumericType, (TimestampType, TimestampNTZType))


def conform_table(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast the schema's columns from a typed DataFrame without scanning its data.

    Raises ``SchemaError`` listing all missing columns or, if none are missing, all type mismatches.
    """
    field_pairs = _match_columns(df, schema, table_name)
    type_mismatches = {
        expected.name: f"expected {expected.dataType.simpleString()}, found {actual.dataType.simpleString()}"
        for expected, actual in field_pairs
        if not _is_compatible_type(actual.dataType, expected)
    }
    if type_mismatches:
        raise SchemaError(table_name, mistyped=type_mismatches)
    log.info("%s fits its schema (%d columns)", table_name, len(df.columns))
    return df.select(
        *(
            _cast(actual, expected.dataType).alias(expected.name)
            for expected, actual in field_pairs
        )
    )


def conform_text(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Like ``conform_table``, but for all-string input: any unparseable value is a type mismatch for its column."""
    field_pairs = _match_columns(df, schema, table_name)
    parsed_cols = {
        expected.name: _parse(named(actual.name), expected.dataType)
        for expected, actual in field_pairs
    }
    failure_count_exprs = (
        count_if(
            trim_to_null(named(actual.name)).isNotNull()
            & parsed_cols[expected.name].isNull()
        )
        for expected, actual in field_pairs
    )
    row_count, *failure_counts = df.agg(F.count("*"), *failure_count_exprs).first()
    type_mismatches = {
        expected.name: f"expected {expected.dataType.simpleString()}, found {count} other value(s)"
        for (expected, _), count in zip(field_pairs, failure_counts)
        if count
    }
    if type_mismatches:
        raise SchemaError(table_name, mistyped=type_mismatches)
    log.info(
        "%s fits its schema (%d rows, %d columns)",
        table_name,
        row_count,
        len(df.columns),
    )
    return df.select(*(value.alias(column) for column, value in parsed_cols.items()))


def _match_columns(
    df: DataFrame, schema: StructType, table_name: str
) -> list[tuple[StructField, StructField]]:
    """Return (expected, actual) field pairs. Column names are matched case-insensitively, as in Spark."""
    actual = {field.name.strip().lower(): field for field in df.schema}
    missing = [
        f.name
        for f in schema
        if f.name.lower() not in actual and not f.metadata.get("optional")
    ]
    if missing:
        raise SchemaError(table_name, missing=missing)
    return [
        (field, actual[field.name.lower()])
        for field in schema
        if field.name.lower() in actual
    ]


def _is_compatible_type(actual: DataType, expected: StructField) -> bool:
    if actual in (expected.dataType, NullType()) or expected.metadata.get("any_type"):
        return True
    return any(
        isinstance(actual, family) and isinstance(expected.dataType, family)
        for family in _TYPE_FAMILIES
    )


def _cast(field: StructField, target_type: DataType) -> Column:
    value = named(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        value = when(~isnan(value), value)
    return value if field.dataType == target_type else value.cast(target_type)


def _parse(text: Column, target_type: DataType) -> Column:
    if target_type == StringType():
        return text
    value = trim_to_null(text)
    if isinstance(target_type, IntegralType):
        # Spreadsheets export integers as "12.0".
        value = regexp_replace(value, r"\.0+\z", "")
    elif target_type == DateType():
        # A plain cast would parse the amount "1250" as January 1 of that year.
        value = when(
            value.rlike(r"\A\d{4}[-/]\d{1,2}[-/]\d{1,2}"), translate(value, "/", "-")
        )
    return value.try_cast(target_type)
