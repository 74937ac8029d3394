"""Row counting through observed metrics on another query, avoiding a separate scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    monotonically_increasing_id,
    size,
    when,
)

ROW_ID = "_row"
# monotonically_increasing_id() starts each partition's ids at a multiple of this value.
_IDS_PER_PARTITION = 1 << 33


class RowCounter:
    """Exposes the input plus a ``ROW_ID`` column as ``rows``. Run a query that scans it fully, then call ``total``."""

    def __init__(self, df: DataFrame):
        self._source, self._seen = df, Observation()
        partition_start_id = when(col(ROW_ID) % _IDS_PER_PARTITION == 0, col(ROW_ID))
        read_once = count(partition_start_id) == size(collect_set(partition_start_id))
        with_row_id = df.withColumn(ROW_ID, monotonically_increasing_id())
        self.rows = with_row_id.observe(
            self._seen, count("*").alias("rows"), read_once.alias("read_once")
        )

    def total(self) -> int:
        """Return the exact row count.

        Observed metrics double-count a partition that Spark recomputes, for example after executor loss. Only then
        does this fall back to a separate ``count()``.
        """
        metrics = self._seen.get
        return metrics["rows"] if metrics["read_once"] else self._source.count()
