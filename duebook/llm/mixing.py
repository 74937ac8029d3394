"""Source mixing to target weights by Poisson resampling, using only native Spark expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from duebook.operators.joins import lookup_join
from duebook.operators.sizing import get_shuffle_partitions
from duebook.sources.workspace import materialise, materialise_with_count

ADDED_COLUMNS = ("repetition_rate", "copies", "copy", "shuffle_key")
# Maximum copies of a document written by one task. Additional copies are distributed to other tasks.
COPIES_PER_TASK = 1024
# The CDF is tabulated over this many standard deviations, plus the same number of counts, on each side of the mean.
# The tail probability outside that range is below the smallest uniform draw.
_POISSON_SPREAD = 12


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` has its target share of the characters.

    Shares are proportional to ``weights`` if given (unlisted sources get zero), otherwise to each source's size raised
    to ``exponent``. The expected output size is ``epochs`` times the corpus size. Each document's copy count is drawn
    from a Poisson distribution whose mean is its source's repetition rate, using a hash of the seed and the document.

    Returns the input columns plus ``repetition_rate``, ``copies``, ``copy`` (one-based) and ``shuffle_key``, globally
    sorted by ``shuffle_key``. Input columns with these names are replaced.

    A null source is treated as a separate source. A null or empty text counts as one character, and long texts count
    in full. Rows with the same id (including null), source and text get the same copy count. Empty input produces
    empty output.
    """
    if not 0 < epochs < math.inf or not all(
        0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError("epochs must be positive, and weights finite and not negative")
    docs = docs.drop(*ADDED_COLUMNS)
    rates, max_copies = _build_rate_table(docs, weights, exponent, epochs)

    doc_hash = xxhash64(lit(seed), "doc_id", "source", "text")
    packed = docs.select(struct("*").alias("doc"), "source", doc_hash.alias("identity"))
    uniform = (shiftrightunsigned("identity", 12) + 0.5) / 2.0**52
    sampled = lookup_join(packed, rates, ["source"], "inner", match_nulls=True).select(
        "doc",
        "identity",
        "repetition_rate",
        (
            col("fewest")
            + size(F.filter("cumulative", lambda cdf_value: cdf_value < uniform))
        ).alias("copies"),
    )

    shuffle_key = shiftrightunsigned(xxhash64("identity", "copy"), 1).alias(
        "shuffle_key"
    )
    mixed = _replicate(sampled.where("copies > 0"), max_copies).select(
        "doc.*", *ADDED_COLUMNS[:-1], shuffle_key
    )
    # The keys are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = floor(shiftright("shuffle_key", 32) * n_partitions / 2.0**31).cast(
        "int"
    )
    return mixed.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _build_rate_table(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
) -> tuple[DataFrame, int]:
    """Return per-source rates and CDFs, materialised so Spark knows their size, and the maximum possible copy count."""
    sizes = docs.groupBy("source").agg(
        F.sum(greatest(length("text"), lit(1))).alias("size")
    )
    weight = F.pow("size", exponent) if weights is None else _source_weight(weights)
    totals, copy_stats = Observation(), Observation()
    weighted, n_sources = materialise_with_count(
        sizes.withColumn("weight", weight).observe(
            totals, F.sum("size").alias("size"), F.sum("weight").alias("weight")
        )
    )
    if n_sources and not totals.get["weight"]:
        raise ValueError("no source of the documents has a positive weight")
    scale = epochs * totals.get["size"] / totals.get["weight"] if n_sources else 0.0
    rates = _with_poisson_cdf(
        weighted.select(
            "source", (col("weight") * scale / col("size")).alias("repetition_rate")
        )
    )
    table = materialise(
        rates.observe(
            copy_stats, F.max(col("fewest") + size("cumulative")).alias("copies")
        )
    )
    return table, copy_stats.get["copies"] or 0


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(by_source)).cast("array<string>"), lit(list(by_source.values()))
    )
    weight_col = when(col("source").isNull(), weights.get(None)).otherwise(
        try_element_at(weight_map, "source")
    )
    return coalesce(weight_col, lit(0.0))


def _with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add ``cumulative``, the Poisson CDF evaluated at ``fewest``, ``fewest + 1`` and so on.

    Each probability mass is computed from the previous one, and they are normalised to sum to one at the end.
    Starting from ``exp(-rate)`` instead would underflow at rates above 745.
    """
    rate = col("repetition_rate")
    half_width = _POISSON_SPREAD * (sqrt(rate) + 1)

    def accumulate_mass(acc: Column, count: Column) -> Column:
        mass = acc.mass * rate / count
        sums = array_append(acc.sums, element_at(acc.sums, -1) + mass)
        return struct(mass.alias("mass"), sums.alias("sums"))

    cdf = aggregate(
        sequence(col("fewest") + 1, ceil(rate + half_width)),
        struct(lit(1.0), array(lit(1.0))).cast(
            "struct<mass: double, sums: array<double>>"
        ),
        accumulate_mass,
        lambda acc: transform(acc.sums, lambda total: total / element_at(acc.sums, -1)),
    )
    return rates.withColumn(
        "fewest", greatest(floor(rate - half_width), lit(0))
    ).withColumn("cumulative", cdf)


def _replicate(sampled: DataFrame, max_copies: int) -> DataFrame:
    batches = sampled.withColumn("first", lit(1).cast("long"))
    if max_copies > COPIES_PER_TASK:
        overflow_starts = sequence(
            lit(COPIES_PER_TASK + 1), "copies", lit(COPIES_PER_TASK)
        )
        overflow = sampled.where(col("copies") > COPIES_PER_TASK).withColumn(
            "first", explode(overflow_starts)
        )
        batches = batches.union(
            overflow.repartition(
                get_shuffle_partitions(sampled.sparkSession), "identity", "first"
            )
        )
    last_copy = least(col("first") + COPIES_PER_TASK - 1, "copies")
    return batches.withColumn("copy", explode(sequence("first", last_copy)))
