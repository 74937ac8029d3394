"""Helpers for joining and filtering a corpus while avoiding shuffles of document text where possible."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, max_by, struct, xxhash64

from duebook.operators.joins import lookup_join
from duebook.sources.workspace import materialise_with_count

# Tables of ids, hashes and counts are broadcast up to this many rows (tens of megabytes). Larger ones are shuffled.
MAX_BROADCAST_ROWS = 500_000


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    max_rows: int,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a narrow lookup table with unique keys and at most ``max_rows`` rows.

    If the table is too large to broadcast in full, only its hot keys are broadcast.
    """
    if _can_broadcast(lookup_df, max_rows):
        return df.join(broadcast(lookup_df), list(keys), how)
    return lookup_join(df, lookup_df, keys, how)


def stage_lookup_table(df: DataFrame) -> DataFrame:
    """Materialise a narrow, fixed-width table for a join, adding a broadcast hint if it is small enough."""
    staged, n_rows = materialise_with_count(df)
    return broadcast(staged) if _can_broadcast(staged, n_rows) else staged


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with duplicate or null ids."""
    return xxhash64("text").alias("text_hash")


def exclude_docs(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``exclusions`` on ``doc_id``, and on ``text_hash`` if ``exclusions`` has that column."""
    return _join_on_doc_keys(docs, exclusions, "anti")


def keep_one_per_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep one row per document marked ``kept`` in ``members``, plus all documents not in ``members``."""
    members = stage_lookup_table(members)
    key_cols = ["doc_id", text_hash()] if "text_hash" in members.columns else ["doc_id"]
    retained = _join_on_doc_keys(docs, members.where("kept"), "semi").select(
        *key_cols, "text", struct("*").alias("row")
    )
    deduplicated = retained.groupBy(retained.columns[: len(key_cols)]).agg(
        max_by("row", xxhash64("text")).alias("row")
    )
    return exclude_docs(docs, members).union(deduplicated.select("row.*"))


def _join_on_doc_keys(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    keys = {"doc_id": col("doc.doc_id"), "text_hash": xxhash64("doc.text")}
    conditions = [
        key.eqNullSafe(col(f"listed.{name}"))
        for name, key in keys.items()
        if name in lookup_df.columns
    ]
    return docs.alias("doc").join(
        lookup_df.alias("listed"), reduce(and_, conditions), how
    )


def _can_broadcast(df: DataFrame, n_rows: int) -> bool:
    broadcast_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return n_rows <= MAX_BROADCAST_ROWS and not broadcast_disabled
