"""Exact deduplication: find candidates with counting quotient filters, then verify them by byte comparison.

Each partition counts its fingerprints in one small filter per shard of the fingerprint space. Each shard's filters are
merged in a single task, where a million duplicates cost no more than two. Only texts whose fingerprint occurs more
than once are then compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)

from duebook.llm.arrays import run_starts, struct_column, sum_by_key
from duebook.llm.frames import (
    MAX_BROADCAST_ROWS,
    keep_one_per_group,
    stage_lookup_table,
    text_hash,
)
from duebook.llm.quotient_filter import FINGERPRINT_BITS, QuotientFilter
from duebook.llm.tasks import apply_text_udf
from duebook.llm.texts import iter_chunks, utf8_bytes
from duebook.sources.workspace import materialise

ROWS_PER_SHARD = 1_000_000
# Each duplicate group is salted into slices of about this many rows for verification.
ROWS_PER_SLICE = 500
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Label each row with the document to keep from its duplicate group. Texts are compared after ASCII lowercasing.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept``, ``text_sha256`` (of the
    lowercased text) and ``text_hash``. Lowering ``fingerprint_bits`` sends more texts to verification but does not
    change the result.

    Null text is treated as empty, and texts of any length are compared in full. Identical rows each count towards the
    group size and get the same result. A row with a null id is kept only if all ids in its group are null. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < fingerprint_bits <= FINGERPRINT_BITS:
        raise ValueError(f"fingerprint_bits must be from 1 to {FINGERPRINT_BITS}")
    n_rows = docs.count()
    shards = max(
        docs.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_SHARD)
    )
    hash_texts = partial(_fingerprint_texts, shards=shards, bits=fingerprint_bits)
    hashed = docs.select(
        "doc_id",
        "text",
        apply_text_udf(hash_texts, "text_sha256 string, fingerprint long").alias("ids"),
    )
    filters = docs.select("text").mapInArrow(
        partial(_build_partition_filters, hash_texts), "shard long, filter binary"
    )
    duplicate_counts = filters.groupBy("shard").applyInArrow(
        _find_duplicate_fingerprints, "fingerprint long, sightings long"
    )

    is_candidate = col("sightings").isNotNull()
    lowercased = translate(coalesce("text", lit("")), _UPPER_CASE, _UPPER_CASE.lower())
    staged = materialise(
        _with_fingerprint_counts(
            hashed.select("doc_id", "text", "ids.*"),
            stage_lookup_table(duplicate_counts),
            n_rows,
        ).select(
            "doc_id",
            "text_sha256",
            text_hash(),
            ceil(col("sightings") / ROWS_PER_SLICE).alias("slices"),
            when(is_candidate, lowercased.cast("binary")).alias("content"),
        )
    )
    singletons = staged.where("slices IS NULL").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    columns = [
        "doc_id",
        "keep_id",
        "group_size",
        expr("doc_id <=> keep_id AS kept"),
        "text_sha256",
        "text_hash",
    ]
    return (
        _verify_candidates(staged.where("slices IS NOT NULL"))
        .select(columns)
        .union(singletons.select(columns))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns. Identical rows are kept once."""
    members = (
        find_exact_duplicates(docs)
        .where("group_size > 1")
        .select("doc_id", "text_hash", "kept")
        .distinct()
    )
    return keep_one_per_group(docs, members)


def _fingerprint_texts(
    texts: pa.LargeStringArray, shards: int, bits: int
) -> pa.StructArray:
    """Compute each text's SHA-256 and derive its fingerprint: a shard id, then the 32 bits stored in the filter."""
    digests = [
        hashlib.sha256(text).digest() for text in utf8_bytes(pc.ascii_lower(texts))
    ]
    shard_hash, filter_hash = (
        np.frombuffer(b"".join(digests), "<i8").reshape(-1, 4).T[:2]
    )
    return struct_column(
        text_sha256=pa.array([digest.hex() for digest in digests], pa.string()),
        fingerprint=(shard_hash % shards) << FINGERPRINT_BITS
        | filter_hash % (1 << bits),
    )


def _build_partition_filters(
    identify: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one filter per shard, or several if the partition has more than ``ROWS_PER_SHARD`` rows."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer += [
            identify(texts).field("fingerprint").to_numpy()
            for texts in iter_chunks(batch["text"])
        ]
        if sum(map(len, buffer)) >= ROWS_PER_SHARD:
            yield _build_shard_filters(np.concatenate(buffer))
            buffer = []
    if sum(map(len, buffer)):
        yield _build_shard_filters(np.concatenate(buffer))


def _build_shard_filters(row_fingerprints: np.ndarray) -> pa.RecordBatch:
    fingerprints, counts = sum_by_key(
        row_fingerprints, np.ones(len(row_fingerprints), np.int64)
    )
    shards, low_bits = np.divmod(fingerprints, 1 << FINGERPRINT_BITS)
    starts = run_starts(shards)
    groups = zip(np.split(low_bits, starts[1:]), np.split(counts, starts[1:]))
    return pa.record_batch(
        {
            "shard": shards[starts],
            "filter": [QuotientFilter.of(*group).to_bytes() for group in groups],
        }
    )


def _find_duplicate_fingerprints(shard: pa.Table) -> pa.Table:
    merged = QuotientFilter.merge(
        QuotientFilter.from_bytes(payload) for payload in shard["filter"].to_pylist()
    )
    fingerprints, counts = merged.entries()
    shard_prefix = shard["shard"][0].as_py() << FINGERPRINT_BITS
    return pa.table(
        {
            "fingerprint": shard_prefix + fingerprints[counts > 1],
            "sightings": counts[counts > 1],
        }
    )


def _with_fingerprint_counts(
    df: DataFrame, duplicate_counts: DataFrame, n_rows: int
) -> DataFrame:
    """Add each row's fingerprint count as ``sightings``, or null if the fingerprint is unique.

    Fewer than ``MAX_BROADCAST_ROWS`` fingerprints can be hot keys. Their rows get the count from a broadcast join and
    are then given a join key that matches nothing, which avoids skew if the second join has to shuffle.
    """
    hot_keys = duplicate_counts.where(
        col("sightings") > max(ROWS_PER_SLICE, n_rows / MAX_BROADCAST_ROWS)
    )
    with_hot_counts = df.join(
        broadcast(hot_keys.withColumnRenamed("sightings", "many")),
        "fingerprint",
        "left",
    )
    join_key = when(isnull("many"), col("fingerprint")).otherwise(
        -1 - shiftrightunsigned(xxhash64("doc_id"), 1)
    )
    with_counts = with_hot_counts.withColumn("fingerprint", join_key).join(
        duplicate_counts, "fingerprint", "left"
    )
    return with_counts.withColumn("sightings", coalesce("many", "sightings"))


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidates by exact bytes and join the results back, salted in proportion to the fingerprint count."""
    groups = candidates.groupBy("text_sha256", "content", "slices").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    replicated = groups.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    ).drop("slices")
    # Salting by the row index in the staged file spreads even identical rows and is deterministic across task retries.
    salted = candidates.withColumn(
        "slice", pmod(xxhash64("doc_id", "_metadata.row_index"), "slices")
    )
    return salted.join(replicated, ["text_sha256", "slice", "content"])
