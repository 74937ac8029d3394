"""Global ranks, running totals and pagination without a single-partition sort.

The input is materialised and range-partitioned on a sample of its sort keys, with one partition per task. Each is
ranked or summed locally after a single shuffle, then offset by one broadcast row summarising the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    desc_nulls_last,
    explode,
    from_json,
    get,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    ntile,
    row_number,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from duebook.defaults import SEED
from duebook.functions.logic import all_of, all_not_null
from duebook.operators.frames import constant_table
from duebook.operators.sizing import task_count
from duebook.sources.workspace import materialise_with_count

# Number of sort keys sampled per partition, and the cap on the total sample size.
SAMPLES_PER_PARTITION = 200
MAX_SAMPLE_SIZE = 1_000_000


@dataclass(frozen=True)
class SortKey:
    """A column to sort by. Nulls come last in either direction."""

    name: str
    descending: bool = False

    @property
    def order(self) -> Column:
        return (
            desc_nulls_last(self.name) if self.descending else asc_nulls_last(self.name)
        )

    @property
    def fields(self) -> tuple[Column, Column]:
        """A null-ordering flag and the value, so nulls sort last when structs are compared in this key's direction."""
        return isnull(self.name) != self.descending, col(self.name)


def get_top_rows(df: DataFrame, order: Sequence[Column], count: int) -> DataFrame:
    """Return the top ``count`` rows with their row number in ``place``. Each task emits only its local top rows."""
    top_df = df.orderBy(*order).limit(count)
    return top_df.select(row_number().over(Window.orderBy(*order)).alias("place"), "*")


def with_rank(
    df: DataFrame,
    value: str,
    name: str,
    by: Sequence[str] = (),
    then: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name``: the descending rank of ``value`` per ``by`` group, with gaps after ties; null if it is null.

    The result is sorted by group, by value descending and by ``then``, so it can be written in rank order without
    another sort. Any number of rows may tie, as ties can span multiple partitions. ``by`` must not be null.
    """
    value_desc = SortKey(value, descending=True)
    partition_cols = ["_slice", *by]
    partitions = _RangePartitions(df, [value_desc, *map(SortKey, then)], by)

    # Only the value at a partition's upper bound can have ties in later partitions.
    at_upper_bound = all_of(
        col(column) == partitions.end()[column] for column in (*by, value)
    )
    group_window = Window.partitionBy(*by).orderBy("_slice")
    offsets = (
        partitions.rows.groupBy(*partition_cols)
        .agg(
            F.count(value).alias("rows"),
            F.min(value).alias("last"),
            count_if(at_upper_bound).alias("tied"),
        )
        .withColumn(
            "tied",
            F.sum("tied").over(Window.partitionBy(*by, "last").orderBy("_slice")),
        )
        .select(
            *partition_cols,
            F.sum("rows")
            .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_rows_ahead"),
            lag("last").over(group_window).alias("_open_value"),
            lag("tied").over(group_window).alias("_open_rows"),
        )
    )
    local_rank = when(
        all_not_null(value),
        F.rank().over(Window.partitionBy(*partition_cols).orderBy(value_desc.order)),
    )
    preceding_ties = when(
        col(value) == col("_open_value"), col("_open_rows")
    ).otherwise(0)
    ranked = _with_partition_offsets(
        partitions.in_order().withColumn("_local_rank", local_rank),
        offsets,
        partition_cols,
    )
    rank = zeroifnull("_rows_ahead") - preceding_ties + col("_local_rank")
    return ranked.withColumn(name, rank).drop(
        "_row", "_slice", "_local_rank", *offsets.columns[len(partition_cols) :]
    )


def with_preceding_totals(
    df: DataFrame,
    order: Sequence[SortKey],
    amounts: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<amount>_ahead``: each amount's running total over the preceding rows of the same ``by`` group.

    Tied rows are ordered arbitrarily, so aggregate them first if they need the same total. ``by`` must not be null.
    """
    partition_cols = ["_slice", *by]
    partitions = _RangePartitions(df, order, by)
    local_window = Window.partitionBy(*partition_cols).orderBy(
        *(key.order for key in order)
    )
    prior_rows = local_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_partitions = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitions.rows.groupBy(*partition_cols)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *partition_cols,
            *(
                F.sum(name).over(prior_partitions).alias(f"_carried_{name}")
                for name in amounts
            ),
        )
    )
    summed = partitions.in_order().withColumns(
        {f"_local_{name}": F.sum(name).over(prior_rows) for name in amounts}
    )
    totals = {
        f"{name}_ahead": zeroifnull(f"_local_{name}") + zeroifnull(f"_carried_{name}")
        for name in amounts
    }
    return (
        _with_partition_offsets(summed, offsets, partition_cols)
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def get_rows_in_range(
    df: DataFrame, order: Sequence[SortKey], first: int, last: int
) -> DataFrame:
    """Return rows with ``place`` from ``first`` to ``last``. Counts every partition but sorts only those in range."""
    partitions = _RangePartitions(df, order)
    selected = []
    offset = 0
    for partition_id, count in sorted(
        partitions.rows.groupBy("_slice").count().collect()
    ):
        if offset < last and first <= offset + count:
            selected.append((partition_id, offset))
        offset += count
    candidates = (
        partitions.around(selected[0][0], selected[-1][0])
        if selected
        else partitions.around(0, 0)
    )
    # Safe to broadcast: at most one row per partition.
    offsets = broadcast(
        constant_table(df.sparkSession, selected, "_slice int, _ahead long")
    )
    local_window = Window.partitionBy("_slice").orderBy(
        *(key.order for key in partitions.keys)
    )
    position = (col("_ahead") + row_number().over(local_window)).alias("place")
    return (
        candidates.join(offsets, "_slice")
        .select(position, *df.columns)
        .where(col("place").between(first, last))
    )


class _RangePartitions:
    """Materialised rows with their range partition id in ``_slice``.

    The id depends only on the row, so it is stable across scans and task retries. ``_row`` is a unique tiebreaker.
    """

    def __init__(self, df: DataFrame, keys: Sequence[SortKey], by: Sequence[str] = ()):
        self.keys = [*map(SortKey, by), *keys, SortKey("_row")]
        self._by = by
        staged_df, count = materialise_with_count(
            df.withColumn("_row", monotonically_increasing_id())
        )
        packed = _pack_sort_keys(self.keys)
        staged_df = staged_df.withColumns(
            {key.name: value for key, value in packed.items()}
        )
        keys_df = staged_df.select(
            *dict.fromkeys(key.name for key in (*self.keys, *packed))
        )
        self._key_type = keys_df.schema
        self._ends = _compute_range_bounds(
            keys_df, [key.order for key in self.keys], count, task_count(staged_df)
        )
        self._stored = staged_df
        self._packed_keys = list(packed)
        self.rows = self._numbered(self._ends)

    def end(self) -> Column:
        """Return the sort keys at the upper bound of a row's partition; null in the last partition."""
        return self._one_of(self._ends)

    def in_order(self) -> DataFrame:
        """Repartition the rows using ``_slice`` as the partition id, and sort within each partition."""
        shuffled = self.rows.repartitionById(len(self._ends) + 1, "_slice")
        # Sort the group columns exactly as a window over them requires, to avoid a second sort.
        return shuffled.sortWithinPartitions(
            "_slice", *self._by, *(key.order for key in self.keys[len(self._by) :])
        )

    def around(self, first: int, last: int) -> DataFrame:
        """Assign exact partition ids only from ``first`` to ``last``, merging the partitions on each side into one.

        The query plan then contains only the bounds of these partitions, regardless of the total partition count.
        """
        start = max(first - 1, 0)
        return self._numbered(self._ends[start : last + 1]).withColumn(
            "_slice", col("_slice") + start
        )

    def _numbered(self, bounds: Sequence[str]) -> DataFrame:
        """Assign partition ids by binary search over the range bounds, resolving one bit of the id per step.

        Each step gets its bound by exploding a single-element array, which stops Spark from inlining the steps into
        each other. Otherwise, the memory needed for query planning grows exponentially with the number of steps.
        """
        df = self._stored.withColumn("_slice", lit(0))
        packed = self._packed_keys
        for bit in reversed(range(len(bounds).bit_length())):
            midpoint = col("_middle")
            is_after = lit(False)
            for key in reversed(packed):
                row_key = col(key.name)
                mid_key = midpoint[key.name]
                is_after = (
                    row_key < mid_key if key.descending else row_key > mid_key
                ) | (is_after & (row_key == mid_key))
            bound = self._one_of(bounds[2**bit - 1 :: 2 ** (bit + 1)])
            df = df.withColumn("_middle", explode(array(bound)))
            df = df.withColumn(
                "_slice",
                2 * col("_slice") + (midpoint.isNotNull() & is_after).cast("int"),
            )
        return df.drop("_middle", *(key.name for key in packed))

    def _one_of(self, bounds: Sequence[str]) -> Column:
        return get(
            from_json(lit(f"[{','.join(bounds)}]"), ArrayType(self._key_type)), "_slice"
        )


def _compute_range_bounds(
    keys_df: DataFrame, order: Sequence[Column], count: int, num_partitions: int
) -> list[str]:
    """Return JSON bounds that split ``count`` rows into roughly equal partitions, without collecting the sample."""
    sample_size = min(num_partitions * SAMPLES_PER_PARTITION, MAX_SAMPLE_SIZE)
    window = Window.orderBy(*order)
    sample = (
        keys_df.sample(sample_size / max(count, sample_size), SEED)
        .orderBy(*order)
        .limit(2 * sample_size)
    )
    tiled = sample.withColumn("_tile", ntile(num_partitions).over(window))
    bounds = tiled.withColumn(
        "_is_end", lag("_tile").over(window) < col("_tile")
    ).where("_is_end")
    return [
        bound
        for _, bound in sorted(
            bounds.select("_tile", to_json(struct(*keys_df.columns))).collect()
        )
    ]


def _pack_sort_keys(keys: Sequence[SortKey]) -> dict[SortKey, Column]:
    """Pack consecutive keys with the same direction into order-preserving structs, to keep comparison code small."""
    packed = {}
    for descending, key_group in groupby(keys, lambda key: key.descending):
        fields = (field for key in key_group for field in key.fields)
        aliased = (field.alias(f"_{index}") for index, field in enumerate(fields))
        packed[SortKey(f"_packed_{len(packed)}", descending)] = struct(*aliased)
    return packed


def _with_partition_offsets(
    df: DataFrame, offsets: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Join the offsets that each group has accumulated over the preceding partitions.

    Only a partition's first group can start in an earlier one, so at most one row per partition has non-null offsets.
    """
    offset_cols = offsets.columns[len(partition_cols) :]
    non_null_offsets = broadcast(offsets.dropna(how="all", subset=offset_cols)).alias(
        "carried"
    )
    join_condition = all_of(
        col(f"sliced.{name}") == col(f"carried.{name}") for name in partition_cols
    )
    return (
        df.alias("sliced")
        .join(non_null_offsets, join_condition, "left")
        .select("sliced.*", *offset_cols)
    )
