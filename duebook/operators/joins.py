"""Equi-joins that handle data skew, where a few keys, or the null key, account for much of a table.

If either side is under ``spark.sql.autoBroadcastJoinThreshold``, these are plain joins and Spark broadcasts that
side. Otherwise, hot keys are detected by sampling. The sample only determines the join strategy for each key:
every row is joined, and the result always matches that of the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    getbit,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from duebook.defaults import SEED
from duebook.functions.logic import all_of, all_not_null
from duebook.operators.sizing import fits_broadcast, get_shuffle_partitions
from duebook.sources.workspace import materialise, materialise_with_count

KEY_SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 500
# A key is hot if it has at least this fraction of an average task's rows, and at least this many sampled rows.
HOT_KEY_TASK_FRACTION = 0.25
HOT_KEY_MIN_SAMPLED_ROWS = 20
MAX_SALTS = 1024
# The Bloom filter is a bitmap of key hashes, stored in pages of 64 words of 64 bits and capped at 16 MB.
BLOOM_BITS_PER_KEY = 32
MAX_BLOOM_PAGES = 32_768
_PAGE_BITS = 64 * 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with at most one row per key; ``how`` is left, inner, semi or anti.

    Rows with a hot key are never shuffled: the few matching lookup rows are broadcast instead. This scans ``df``
    more than once, so materialise it first if it is expensive to compute.
    """
    lookup_keys = [f"_partner_{key}" for key in keys]
    join_condition = all_of(
        (
            col(key).eqNullSafe(col(lookup_key))
            if match_nulls
            else col(key) == col(lookup_key)
        )
        for key, lookup_key in zip(keys, lookup_keys)
    )
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys)))

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, join_condition, how).drop(*lookup_keys)

    if fits_broadcast(lookup_df):
        return join(df, lookup_df)
    if fits_broadcast(df):
        # Micro-batch against a large lookup table: prefilter the table with a semi join to avoid shuffling all of it.
        return join(df, lookup_df.join(df.select(*keys), join_condition, "semi"))
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return join(df, lookup_df)
    # Safe to broadcast: at most MAX_HOT_KEYS values per key column, and one row per key.
    hot_lookup_df = broadcast(
        lookup_df.where(_matches_key_values(lookup_keys, hot_keys))
    )
    is_hot = _matches_key_values(keys, hot_keys)
    return join(df.where(~is_hot), lookup_df).unionByName(
        join(df.where(is_hot), hot_lookup_df)
    )


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be duplicated and skewed on both sides.

    Rows with a hot key are distributed across several salts, and matching rows on the other side are replicated to each.
    """
    left = left.where(all_not_null(key))
    right = right.where(all_not_null(key))
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, key)
    num_salts = min(get_shuffle_partitions(left.sparkSession), MAX_SALTS)

    def get_salt_count(df: DataFrame) -> Column:
        return when(
            _matches_key_values([key], find_hot_keys(df, [key])), num_salts
        ).otherwise(1)

    def assign_salt(df: DataFrame, salt_count: Column) -> Column:
        # The partition id spreads exact duplicates. Unlike a random salt, it is stable across task retries.
        return pmod(F.hash(spark_partition_id(), *df.columns), salt_count)

    def explode_salts(salt_count: Column) -> Column:
        return explode(sequence(lit(0), salt_count - 1))

    left_salts = get_salt_count(left)
    right_salts = get_salt_count(right)
    left = left.withColumn("_left", assign_salt(left, left_salts)).withColumn(
        "_right", explode_salts(right_salts)
    )
    right = right.withColumn("_right", assign_salt(right, right_salts)).withColumn(
        "_left", explode_salts(left_salts)
    )
    return left.join(right, [key, "_left", "_right"]).drop("_left", "_right")


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``lookup_df`` and rows whose key is not.

    Only the first result needs joining. It includes a few false positives, and more once the lookup table exceeds
    the Bloom filter's capacity; there are no false negatives. Each result scans ``df`` once.
    """
    if fits_broadcast(df):
        return df, df.limit(0)
    key_hash = F.hash(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    hashes, hash_count = materialise_with_count(
        lookup_df.select(key_hash.alias("hash"))
    )
    num_pages = min(hash_count * BLOOM_BITS_PER_KEY // _PAGE_BITS + 1, MAX_BLOOM_PAGES)
    page, word, bit = _bloom_bit_position(key_hash, num_pages)
    # Safe to broadcast: at most MAX_BLOOM_PAGES rows.
    probed = df.join(
        broadcast(materialise(_build_bloom_pages(hashes, num_pages))),
        page == col("_page"),
        "left",
    )
    is_set = getbit(zeroifnull(get("_words", word)), bit) == 1
    return probed.where(is_set).drop("_page", "_words"), probed.where(~is_set).drop(
        "_page", "_words"
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Return up to ``MAX_HOT_KEYS`` of the most frequent keys in a sample, including null."""
    sampled = df.select(struct(*keys).alias("key")).sample(KEY_SAMPLE_FRACTION, SEED)
    counts = sampled.rollup("key").agg(count("*").alias("n"))
    # The rollup's grand total has a null struct and sorts first.
    top = counts.orderBy(desc("n"), "key").take(MAX_HOT_KEYS + 1)
    min_fraction = HOT_KEY_TASK_FRACTION / get_shuffle_partitions(df.sparkSession)
    return [
        row.key
        for row in top[1:]
        if row.n >= max(HOT_KEY_MIN_SAMPLED_ROWS, min_fraction * top[0].n)
    ]


def _bloom_bit_position(
    key_hash: Column, num_pages: int
) -> tuple[Column, Column, Column]:
    """Return the page, word and bit indices of a hash in the Bloom filter."""
    return (
        shiftrightunsigned(key_hash, 12) % num_pages,
        shiftright(key_hash, 6).bitwiseAND(63),
        key_hash.bitwiseAND(63),
    )


def _build_bloom_pages(hashes: DataFrame, num_pages: int) -> DataFrame:
    """Build the Bloom filter as one row per non-empty ``_page``, with its bitmap in ``_words``."""
    page, word, bit = _bloom_bit_position(col("hash"), num_pages)
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    by_word = (
        hashes.withColumn("_page", page)
        .repartition("_page")
        .groupBy("_page", word.alias("word"))
    )
    sparse_words = map_from_entries(collect_list(struct("word", "bits"))).alias(
        "filled"
    )
    dense_words = transform(
        sequence(lit(0), lit(63)), lambda i: zeroifnull(try_element_at("filled", i))
    )
    per_page = (
        by_word.agg(bit_or(mask).alias("bits")).groupBy("_page").agg(sparse_words)
    )
    return per_page.select("_page", dense_words.alias("_words"))


def _matches_key_values(
    column_names: Sequence[str], key_values: Sequence[Row]
) -> Column:
    """Return a predicate, never null, that each column matches one of the ``key_values`` at the same position."""
    if not key_values:
        return lit(False)

    def isin_null_safe(column: Column, values: Sequence) -> Column:
        in_values = column.isin(
            [value for value in dict.fromkeys(values) if value is not None]
        )
        return (
            (column.isNull() | in_values)
            if None in values
            else (column.isNotNull() & in_values)
        )

    return all_of(
        isin_null_safe(col(name), values)
        for name, values in zip(column_names, zip(*key_values))
    )
