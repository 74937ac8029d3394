"""Helpers for building and reshaping report DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Group label for the grand total.
OVERALL = "all"


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and needs no Python task to read it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def with_placeholders(
    df: DataFrame, keys: Sequence[str], groups: Iterable[Sequence]
) -> DataFrame:
    """Append one row per expected group, with null non-key columns, so aggregations include empty groups."""
    placeholders = constant_table(
        df.sparkSession, groups, StructType([df.schema[key] for key in keys])
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def with_overall(df: DataFrame, key: str) -> DataFrame:
    """Duplicate each row into the ``all`` group, so grouping by ``key`` also produces a grand total."""
    return df.withColumn(key, explode(array(key, lit(OVERALL))))


def unpivot_cases(
    df: DataFrame,
    key: str,
    cases: Mapping[str, Mapping[str, Column]],
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each row into one row per case, labelled in column ``key``. All cases must define the same columns."""
    case_structs = [
        struct(
            lit(label).alias(key), *(expr.alias(name) for name, expr in exprs.items())
        )
        for label, exprs in cases.items()
    ]
    return df.select(*id_cols, inline(array(*case_structs)))
