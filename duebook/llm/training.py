"""Bounded, deterministic sampling of labelled documents for classifier training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from duebook.operators.joins import lookup_join
from duebook.sources.workspace import materialise, materialise_with_count


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def draw_sample(
    df: DataFrame, key: str, size: int, seed: int, balance_by: str | None = None
) -> DataFrame:
    """Sample up to ``size`` rows by hashing their unique ``key``, adding a pseudorandom sort column ``draw``.

    Each ``balance_by`` group contributes about the same number of rows, provided it has enough.
    """
    materialised, row_count = materialise_with_count(df)
    if balance_by:
        with_counts = lookup_join(
            materialised,
            materialise(materialised.groupBy(balance_by).count()),
            [balance_by],
        )
    else:
        with_counts = materialised.withColumn("count", lit(row_count))
    with_draw = with_counts.select(
        *df.columns,
        ((xxhash64(key, lit(seed)) / 2.0**64 + 0.5) * col("count")).alias("draw"),
    )
    # ``draw`` approximates the row's rank. The probability that this prefilter drops a needed row is below 1e-80.
    return (
        with_draw.where(col("draw") <= 2 * size + 400)
        .orderBy("draw", *df.columns)
        .limit(size)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int, even: bool = False
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc_id``, ``label``, ``draw`` and full ``text`` by hashing the id.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels, labels without a matching document and ids with
    conflicting labels are dropped, and rows are deduplicated by id. ``draw`` is a pseudorandom sort key. With
    ``even``, the classes are approximately balanced, provided each has enough rows.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other")
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .select("doc_id", "label")
    )
    sampled_labels = broadcast(
        draw_sample(
            valid_labels, "doc_id", max_examples, seed, "label" if even else None
        )
    )
    sampled_docs = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        sampled_labels, "doc_id"
    )
    return materialise(
        sampled_docs.groupBy("doc_id", "label", "draw").agg(F.max("text").alias("text"))
    )


def collect_sample(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect ``label`` and ``text`` in ``draw`` order while the cumulative text size fits within ``max_bytes``."""
    sizes = sample.select("doc_id", "draw", octet_length("text").alias("bytes")).where(
        col("bytes") <= max_bytes
    )
    # An unpartitioned window is safe here because the sample size is bounded.
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("draw", "doc_id"))
    selected_ids = (
        sizes.withColumn("so_far", cumulative_bytes)
        .where(col("so_far") <= max_bytes)
        .select("doc_id")
    )
    table = sample.join(broadcast(selected_ids), "doc_id").toArrow()
    return table.sort_by([("draw", "ascending"), ("doc_id", "ascending")]).select(
        ["label", "text"]
    )
