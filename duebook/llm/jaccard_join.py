"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global token orderings.

When all sets are sorted by the same token ordering, two similar sets must share a token in their short *prefixes*.
This holds for any ordering (Rong et al., 2013), so the join intersects several prefix filters in three steps:

1. Hash-ordered prefixes prune documents with too little overlap with any other, without generating pairs.
2. The remaining documents' shingles are counted and sorted rarest first, which keeps boilerplate out of the prefixes.
   This ordering determines the candidate sets, which are grouped into *batches* of bounded size.
3. Within a batch, a pair is verified only if it shares a prefix token in each of ``shingles.TOKEN_ORDERINGS``.

Sets are shuffled to batches, which return edges between similar sets; candidate pairs are never shuffled. Shingles
are represented as 64-bit hashes. No caps are applied to candidates or results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from duebook.llm.arrays import find_sorted, struct_column
from duebook.llm.components import connected_components, with_root
from duebook.llm.frames import MAX_BROADCAST_ROWS, keep_one_per_group, look_up
from duebook.llm.shingles import (
    ShingleSet,
    JaccardSimilarity,
    all_links,
    spanning_links,
)
from duebook.llm.tasks import apply_text_udf, distribute_library
from duebook.operators.sizing import get_shuffle_partitions
from duebook.sources.workspace import materialise, materialise_with_count

# Target batch size. A batch holds fewer sets when they contain many shingles.
SETS_PER_BATCH = 256
SHINGLES_PER_BATCH = 500_000
# Fraction of sets sampled to detect hot tokens. Sampling error does not affect the final counts.
SAMPLE_FRACTION = 1 / 32


def cluster_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Sets that share a frequent token are first compared in random batches. Sets connected in that pass need not be
    compared again, so the cost of a large near-duplicate cluster is roughly linear rather than quadratic.

    A null text or one without words has no shingles and matches nothing. Long texts are not truncated. Rows with the
    same id are treated as one document with the edges of all its texts. A row with a null id matches nothing and has
    a null component. Other columns are ignored, and empty input produces empty output.
    """
    profiles, duplicates, sets = _prepare_shingle_sets(docs, similarity)
    cells, n_sets = materialise_with_count(_assign_cells(sets, similarity))
    preclusters = connected_components(
        _compare(_assign_random_batches(cells), sets, similarity, spanning_links)
    )
    grouped = materialise(with_root(cells, preclusters, "group", "group"))
    edges = (
        _compare(
            _build_comparison_batches(grouped, n_sets), sets, similarity, spanning_links
        )
        .union(preclusters)
        .union(duplicates)
    )
    return with_root(
        profiles.select("doc_id", "n_shingles"),
        connected_components(edges),
        "doc_id",
        "component_id",
    )


def find_similar_pairs(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return all similar pairs as ``a`` < ``b`` and ``jaccard``. Edge cases follow ``cluster_near_duplicates``.

    Documents with identical sets are paired only with the smallest id among them, which represents them in all other
    pairs. A cluster of distinct near-duplicates produces one row per similar pair.
    """
    _, duplicates, sets = _prepare_shingle_sets(docs, similarity)
    batches = _build_comparison_batches(
        *materialise_with_count(_assign_cells(sets, similarity))
    )
    edges = _compare(batches, sets, similarity, all_links, lit(1.0).alias("jaccard"))
    return edges.union(duplicates.withColumn("jaccard", lit(1.0))).distinct()


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns. Rows with a null id are also kept."""
    clusters = (
        cluster_near_duplicates(docs, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "component_id")
        .count()
    )
    affected = clusters.where("doc_id != component_id OR count > 1")
    return keep_one_per_group(
        docs, affected.select("doc_id", expr("doc_id = component_id AS kept"))
    )


def _prepare_shingle_sets(
    docs: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row profiles, edges between identical sets, and the deduplicated candidate sets."""
    texts = docs.select("doc_id", "text")
    profile = apply_text_udf(
        lambda batch: _compute_profiles(batch, similarity),
        "n_shingles long, digest binary, spare long",
    )
    profiles = materialise(
        texts.select("doc_id", profile.alias("profile")).select("doc_id", "profile.*")
    )

    filtered = profiles.where("n_shingles > 0").join(
        _apply_prefix_filter(texts, profiles, similarity), "doc_id", "semi"
    )
    canonical, count = materialise_with_count(
        filtered.groupBy("digest").agg(F.min("doc_id").alias("original"))
    )
    duplicates = look_up(profiles, canonical, count, ["digest"], "inner").where(
        "original != doc_id"
    )

    candidates = look_up(
        texts,
        canonical.select(col("original").alias("doc_id")),
        count,
        ["doc_id"],
        "semi",
    )
    tokens = apply_text_udf(
        lambda batch: similarity.sets(batch).to_arrow(), "array<long>"
    )
    numbered = candidates.select(monotonically_increasing_id(), "doc_id", tokens).toDF(
        "set", "group", "tokens"
    )
    sets = materialise(numbered.withColumn("size", size("tokens").cast("long")))
    return (
        profiles,
        duplicates.select("original", "doc_id"),
        materialise(_sort_tokens_by_rarity(sets, similarity)),
    )


def _compute_profiles(
    texts: pa.LargeStringArray, similarity: JaccardSimilarity
) -> pa.Array:
    sets = similarity.sets(texts)
    digests = pa.array([hashlib.sha256(row).digest()[:16] for row in sets], pa.binary())
    return struct_column(
        n_shingles=sets.lengths,
        digest=digests,
        spare=similarity.screen(sets.lengths)[1],
    )


def _apply_prefix_filter(
    texts: DataFrame, profiles: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ids whose extended hash-ordered prefix shares enough tokens with others. Duplicate ids always pass."""

    def extract_extended_prefixes(batch: pa.LargeStringArray) -> pa.Array:
        sets = similarity.sets(batch)
        return sets.where(
            sets.positions()
            < np.repeat(similarity.screen(sets.lengths)[0], sets.lengths)
        ).to_arrow()

    tokens = texts.select(
        "doc_id",
        explode(apply_text_udf(extract_extended_prefixes, "array<long>")).alias(
            "token"
        ),
    )
    token_counts = tokens.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unshared = token_counts.where("holders = 1").select(
        "doc_id", lit(-1).alias("spare"), lit(0).alias("rows")
    )
    by_doc = unshared.union(profiles.select("doc_id", "spare", lit(1))).groupBy(
        "doc_id"
    )
    is_candidate = (F.sum("spare") >= 0) | (F.sum("rows") > 1)
    return by_doc.agg(is_candidate.alias("passed")).where("passed").select("doc_id")


def _sort_tokens_by_rarity(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each set's ``size`` and shared ``tokens``, rarest first, dropping sets below the minimum overlap."""
    shared = (
        _find_shared_tokens(sets)
        .groupBy("set")
        .agg(collect_list(struct("holders", "token")).alias("tokens"))
    )
    candidates = shared.join(sets.drop("tokens"), "set").where(
        size("tokens") >= _min_overlap(similarity)
    )
    return candidates.withColumn("tokens", sort_array("tokens")["token"])


def _find_shared_tokens(sets: DataFrame) -> DataFrame:
    """Return a row per set and shared ``token``, with its position (``place``) and document frequency (``holders``).

    Frequencies are counted with a window over each token, in one shuffle. Hot tokens use precomputed counts and are
    also partitioned by set to avoid skew.
    """
    exploded = sets.select("*", posexplode("tokens").alias("place", "token")).drop(
        "tokens"
    )
    joined = exploded.join(broadcast(_find_hot_tokens(sets)), "token", "left")
    token_window = Window.partitionBy("token", when(isnotnull("holders"), col("set")))
    return joined.withColumn(
        "holders", coalesce("holders", F.count("*").over(token_window))
    ).where("holders > 1")


def _find_hot_tokens(sets: DataFrame) -> DataFrame:
    """Return each hot ``token`` with its exact document frequency (``holders``), pre-aggregated per partition.

    A hot token accounts for over ``1 / MAX_BROADCAST_ROWS`` of the sampled occurrences, which bounds the result size.
    """
    distribute_library(sets.sparkSession)
    sampled = sets.sample(SAMPLE_FRACTION, seed=0).select(
        explode("tokens").alias("token")
    )
    threshold = greatest(
        sampled.agg(F.count("*") / MAX_BROADCAST_ROWS).scalar(),
        lit(SETS_PER_BATCH * SAMPLE_FRACTION),
    )
    hot_tokens = np.sort(
        sampled.groupBy("token")
        .count()
        .where(col("count") > threshold)
        .toArrow()["token"]
        .to_numpy()
    )

    def count_hot_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(hot_tokens), np.int64)
        for batch in batches:
            indices = find_sorted(hot_tokens, batch["tokens"].flatten().to_numpy())
            counts += np.bincount(indices[indices >= 0], minlength=len(hot_tokens))
        yield pa.record_batch({"token": hot_tokens, "holders": counts}).filter(
            counts > 0
        )

    partial_counts = sets.select("tokens").mapInArrow(
        count_hot_tokens, "token long, holders long"
    )
    return partial_counts.groupBy("token").agg(F.sum("holders").alias("holders"))


def _assign_cells(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each set's ``prefix`` tokens that occur in other prefixes, and the most frequent one as its ``cell``.

    ``reach`` is the positional filter bound: the largest size of a matching set if this is their first shared token.
    """
    n_shared = size("tokens").cast("long")
    prefix = F.slice("tokens", 1, (n_shared - _min_overlap(similarity) + 1).cast("int"))
    entries = _find_shared_tokens(
        sets.withColumns({"shared": n_shared, "tokens": prefix})
    )
    max_total_size = floor(
        (col("shared") - col("place")) * (100 + similarity.percent) / similarity.percent
    )
    return entries.groupBy("set", "group", "size").agg(
        F.max(struct("holders", "token")).alias("cell"),
        collect_list(
            struct("token", "holders", (max_total_size - col("size")).alias("reach"))
        ).alias("prefix"),
    )


def _assign_random_batches(cells: DataFrame) -> DataFrame:
    """Assign sets in oversized cells to random batches twice, so that batches overlap and their edges connect.

    The first assignment buckets sets within a cell. The second spans cells: within each bucket, a set is keyed by the
    MinHash of its frequent prefix tokens, salted with the bucket id.
    """
    n_buckets = ceil(col("cell.holders") * _batch_fraction())
    replicated = cells.where(n_buckets > 1).withColumn("deal", explode(lit([0, 1])))
    bucket = pmod(xxhash64("set", "deal"), n_buckets)
    frequent = F.filter(
        "prefix", lambda entry: 2 * entry.holders >= col("cell.holders")
    )
    min_hash = array_min(
        transform(frequent, lambda entry: xxhash64(entry.token, bucket))
    )
    batch_key = array(
        when(col("deal") == 0, col("cell.token")).otherwise(min_hash), bucket
    )
    return replicated.select(
        batch_key.alias("batch"), "set", "group", lit(None).cast("long").alias("tile")
    )


def _build_comparison_batches(cells: DataFrame, n_sets: int) -> DataFrame:
    """Build batches covering all pairs that share a prefix token, satisfy the ``reach`` bound and differ in ``group``.

    Each set belongs to a block (``party``): its group if that is large, otherwise its cell. For each comparison
    between or within blocks, both sides are split into tiles of half a batch, and each pair of tiles forms a batch.
    """
    large_groups = (
        cells.groupBy("group").count().where(col("count") > SETS_PER_BATCH // 4)
    )
    flagged = look_up(cells, large_groups, n_sets, ["group"]).withColumn(
        "large", isnotnull("count")
    )
    block_key = when(col("large"), xxhash64("group")).otherwise(col("cell.token"))
    assignments, count = materialise_with_count(
        _assign_comparisons(flagged.withColumn("party", block_key))
    )

    def count_tiles(side: str) -> Column:
        return ceil(2 * F.sum(when(col("side") == col(side), _batch_fraction()))).alias(
            f"{side}_tiles"
        )

    tile_counts = (
        assignments.groupBy("low", "high")
        .agg(count_tiles("low"), count_tiles("high"))
        .dropna()
    )
    is_low = col("side") == col("low")
    same_block = col("low") == col("high")
    own_tile = pmod(
        xxhash64("set"), when(is_low, col("low_tiles")).otherwise(col("high_tiles"))
    )
    n_other_tiles = when(is_low, col("high_tiles")).otherwise(col("low_tiles"))
    tiled = look_up(
        assignments, tile_counts, count, ["low", "high"], "inner"
    ).withColumn("own", own_tile)
    tiled = tiled.withColumn("other", explode(sequence(lit(0), n_other_tiles - 1)))
    is_first = when(same_block, col("own") <= col("other")).otherwise(is_low)
    tile_pair = when(is_first, array("own", "other")).otherwise(array("other", "own"))
    tile = when(~same_block | (col("own") != col("other")), is_first.cast("long"))
    return tiled.select(
        concat(array("low", "high"), tile_pair).alias("batch"),
        "set",
        "group",
        tile.alias("tile"),
    )


def _assign_comparisons(sets: DataFrame) -> DataFrame:
    """Return the block pairs (``low``, ``high``) in which each set must be compared, and its ``side`` in each.

    Each prefix token is joined to one summary row per block rather than to the block's members. All cells form a
    single side against a large group, so that group's members are shuffled once instead of once per cell.
    """
    n_salts = least(
        ceil(col("holders") / SETS_PER_BATCH),
        lit(get_shuffle_partitions(sets.sparkSession)),
    )
    index = sets.select(
        "set", "group", "party", "large", "size", inline("prefix")
    ).withColumn("salts", n_salts)
    summaries = index.groupBy(
        "token", "salts", col("party").alias("host"), col("large").alias("large_host")
    ).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("widest_reach"),
        when(F.min("group") == F.max("group"), F.min("group")).alias("only_group"),
    )
    salted_summaries = summaries.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    joined = index.withColumn("salt", pmod(xxhash64("set"), "salts")).join(
        salted_summaries, ["token", "salt"]
    )
    candidates = joined.where(
        "least_size <= reach AND size <= widest_reach AND group IS DISTINCT FROM only_group"
    )
    own = expr("if(large_host > large, ~host, party)")
    other = expr("if(large > large_host, ~party, host)")
    sides = (
        own.alias("side"),
        least(own, other).alias("low"),
        greatest(own, other).alias("high"),
    )
    return candidates.select("set", "group", "size", *sides).distinct()


def _compare(
    batches: DataFrame,
    sets: DataFrame,
    similarity: JaccardSimilarity,
    find: Callable[..., Iterable[tuple]],
    *figures: Column,
) -> DataFrame:
    """Apply ``find`` to each batch, returning groups ``a`` and ``b`` plus columns with the schema of ``figures``."""
    schema = batches.select(
        col("group").alias("a"), col("group").alias("b"), *figures
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def compare_batch(batch: pa.Table) -> pa.Table:
        edges = find(
            [ShingleSet(**row) for row in batch.drop_columns("batch").to_pylist()],
            similarity,
        )
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, edge)) for edge in edges], arrow_schema
        )

    return (
        batches.join(sets.drop("group"), "set")
        .drop("set")
        .groupBy("batch")
        .applyInArrow(compare_batch, schema)
    )


def _min_overlap(similarity: JaccardSimilarity) -> Column:
    return ceil(col("size") * similarity.percent / 100)


def _batch_fraction() -> Column:
    """Return the fraction of a batch's capacity that a set uses."""
    return least(
        greatest(col("size") / SHINGLES_PER_BATCH, lit(1 / SETS_PER_BATCH)), lit(0.5)
    )
