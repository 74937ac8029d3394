"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from duebook.llm.frames import look_up
from duebook.sources.workspace import materialise, materialise_with_count


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root``, the smallest node in its component, given edges between ``a`` and ``b``.

    Root nodes get no row. Each step aggregates a minimum and joins it back instead of collecting adjacency lists. The
    number of steps grows with the logarithm of the component size, and each is materialised in the shared folder.
    """
    oriented_cols = greatest("a", "b").alias("node"), least("a", "b").alias("root")
    edges, count = materialise_with_count(pairs.where("a != b").select(*oriented_cols))
    steps = cycle((_small_star, _large_star))
    unchanged_steps = 0
    while count and unchanged_steps < 2:
        metrics = Observation()
        edges = materialise(
            next(steps)(edges, count)
            .observe(metrics, count_if("moved").alias("moved"))
            .drop("moved")
        )
        unchanged_steps = 0 if metrics.get["moved"] else unchanged_steps + 1
    return edges.distinct()


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of ``node_col``, falling back to the node itself if it has none."""
    joined = df.join(roots, col(node_col) == col("node"), "left")
    return joined.withColumn(output_col, coalesce("root", node_col)).drop(
        "node", "root"
    )


def _small_star(edges: DataFrame, count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    changed = col("root") != col("lowest")
    node = when(changed, col("root")).otherwise(col("node"))
    return (
        _with_min_neighbour(edges, count, "node")
        .select(node, "lowest", changed)
        .toDF("node", "root", "moved")
    )


def _large_star(edges: DataFrame, count: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    root = coalesce("lowest", "root")
    changed = isnotnull("lowest")
    return (
        _with_min_neighbour(edges, count, "root")
        .select("node", root, changed)
        .toDF("node", "root", "moved")
    )


def _with_min_neighbour(edges: DataFrame, count: int, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the smallest out-neighbour of the node in ``endpoint_col``, or null if it has none."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root")).toDF(endpoint_col, "lowest")
    )
    return look_up(edges, min_neighbours, count, [endpoint_col])
