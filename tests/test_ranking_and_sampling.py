import math
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id, when
from duebook.operators.frames import constant_table
from duebook.operators.ranking import (
    SortKey,
    get_rows_in_range,
    with_preceding_totals,
    with_rank,
)
from duebook.plans import reports
from tests.support import assert_same_rows, explain_plan, collect_sorted_rows

GROUPED_VALUES = st.lists(
    st.tuples(st.sampled_from("abc"), st.none() | st.integers(-9, 9)), max_size=80
)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(GROUPED_VALUES)
def test_rank_counts_larger_values_within_group(spark, as_on_a_cluster, rows):
    ranked_df = with_rank(
        constant_table(spark, rows, "team string, value long"),
        "value",
        "rank",
        by=["team"],
    )

    def expected_rank(team, value):
        return (
            None
            if value is None
            else 1 + sum(t == team and v is not None and v > value for t, v in rows)
        )

    assert Counter(map(tuple, ranked_df.collect())) == Counter(
        (*row, expected_rank(*row)) for row in rows
    )


def test_rank_matches_window_rank_on_skewed_data(spark, as_on_a_cluster):
    df = spark.range(30_000).select(
        when(col("id") % 3 == 0, 500).otherwise(col("id") % 997).alias("value")
    )
    expected_df = df.withColumn(
        "rank", expr("bigint(rank() OVER (ORDER BY value DESC))")
    )
    assert_same_rows(with_rank(df, "value", "rank"), expected_df)


def test_ranking_sorts_rows_and_distributes_ties_across_partitions(spark):
    value_col = when(col("id") % 4 > 0, 3000).when(col("id") % 8 > 0, col("id"))
    df = spark.range(8000, numPartitions=8).select(
        value_col.alias("value"), (col("id") % 3).alias("next")
    )
    ranked_rows = (
        with_rank(df, "value", "rank", then=["next"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert [row[:2] for row in ranked_rows] == list(
        map(tuple, df.orderBy(desc("value"), "next").collect())
    )
    values = [row.value for row in ranked_rows]
    assert all(
        row.rank == (row.value and values.index(row.value) + 1) for row in ranked_rows
    )
    assert max(Counter(row.task for row in ranked_rows).values()) < 2000


def count_shuffles_with_column(df, column):
    """Count the shuffles in the physical plan whose input includes the given column."""
    return sum(
        f"{column}#" in columns
        for columns in re.findall(r"\) Exchange\nInput \S+ (.*)", explain_plan(df))
    )


def test_ranking_running_totals_and_deep_pagination_shuffle_rows_once(
    spark, as_on_a_cluster
):
    df = spark.range(5000).select("id", F.hex("id").alias("payload"))
    sort_keys = [SortKey("id", descending=True)]
    assert count_shuffles_with_column(with_rank(df, "id", "rank"), "payload") == 1
    totals_df = with_preceding_totals(df, sort_keys, ["id"])
    page_df = get_rows_in_range(df, sort_keys, 2001, 2002)
    assert (
        count_shuffles_with_column(totals_df, "payload")
        == count_shuffles_with_column(page_df, "payload")
        == 1
    )
    assert [row[2] for row in collect_sorted_rows(totals_df)] == [
        sum(range(n + 1, 5000)) for n in range(5000)
    ]
    assert collect_sorted_rows(page_df) == [(2001, 2999, "BB7"), (2002, 2998, "BB6")]


def test_partition_boundaries_support_special_strings_and_floats(
    spark, as_on_a_cluster
):
    texts = [None, "", '"', "\\", "\n", "é", "😀"]
    numbers = [None, math.nan, math.inf, -math.inf, 0.1, 1e-300]
    df = constant_table(
        spark,
        [(text, number) for text in texts for number in numbers] * 3,
        "text string, x double",
    )
    expected_df = df.withColumn(
        "rank", expr("if(x IS NULL, NULL, bigint(rank() OVER (ORDER BY x DESC)))")
    )
    assert_same_rows(
        with_rank(df, "x", "rank", then=["text"]).drop("x"), expected_df.drop("x")
    )


def test_risk_matrix_sample_with_shuffle_join_reads_raw_tables_and_matches_broadcast(
    spark, medium_data, request
):
    broadcast_result = reports.risk_matrix_sample(
        spark, medium_data, per_tier=20
    ).toArrow()
    request.getfixturevalue("as_on_a_cluster")
    shuffle_result = reports.risk_matrix_sample(spark, medium_data, per_tier=20)
    files_read = {path.rpartition("/")[2] for path in shuffle_result.inputFiles()}
    assert files_read == {"master_ledger.parquet", "risk_registry.parquet"}
    assert_same_rows(shuffle_result, broadcast_result)
