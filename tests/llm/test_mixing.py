import math

import pytest
from pyspark.sql.functions import col, lit, when

from duebook.llm import mixing, queries
from tests.llm.corpus import make_documents
from tests.support import assert_same_rows, explain_plan, settings


@pytest.fixture(scope="module")
def uneven(spark):
    """Return equal-length documents: 16,000 from the web, 3,000 from books and 1,000 with a null source."""
    source = when(col("id") % 20 < 16, "web").when(col("id") % 20 < 19, "books")
    return spark.range(20_000).select(
        col("id").alias("doc_id"), lit("text").alias("text"), source.alias("source")
    )


def test_mixture_matches_source_weights_with_poisson_copy_counts(uneven):
    mixed = mixing.mix_sources(
        uneven, {"web": 2, "books": 1, None: 1, "absent": 9}, epochs=1.2
    ).toPandas()
    source_counts = dict(mixed.source.value_counts(dropna=False))
    assert source_counts == pytest.approx(
        {"web": 12_000, "books": 6000, None: 6000}, 0.04
    )
    copy_histogram = (
        mixed[mixed.source == "web"].groupby("doc_id").size().value_counts()
    )
    for copies in range(1, 5):
        expected = 16_000 * math.exp(-0.75) * 0.75**copies / math.factorial(copies)
        assert copy_histogram[copies] == pytest.approx(
            expected, abs=4 * math.sqrt(expected)
        )
    assert mixed.groupby("doc_id")["copy"].rank().eq(mixed["copy"]).all()


def test_excludes_unlisted_sources_and_weights_by_character_count(spark):
    docs = spark.range(3000).selectExpr(
        "id doc_id", "repeat('x', 1 + id % 3 * 2) text", "string(id % 3) source"
    )
    rates = (
        mixing.mix_sources(docs, {"0": 1, "1": 1})
        .select("source", "repetition_rate")
        .distinct()
    )
    assert dict(rates.collect()) == {"0": 4.5, "1": 1.5}


def test_global_shuffle_order_depends_on_seed_but_not_partitioning(uneven):
    def collect_mixture(docs, seed=0):
        return mixing.mix_sources(docs, seed=seed).toPandas()

    mixed = collect_mixture(uneven)
    assert (
        mixed.shuffle_key.is_monotonic_increasing
        and abs(mixed.doc_id.corr(mixed.shuffle_key)) < 0.03
    )
    assert mixed.equals(collect_mixture(uneven.repartition(3))) and not mixed.equals(
        collect_mixture(uneven, seed=1)
    )


def test_mixture_is_unchanged_when_broadcast_join_is_disabled(spark, uneven):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_join_result = mixing.mix_sources(uneven).toArrow()
    assert_same_rows(shuffle_join_result, mixing.mix_sources(uneven))


def test_high_repetition_rate_does_not_underflow_or_lose_copies(spark):
    mixed = mixing.mix_sources(
        make_documents(spark, ["a", "b"]), epochs=5000
    ).toPandas()
    for _, copies in mixed.groupby("doc_id")["copy"]:
        assert (
            sorted(copies) == list(range(1, len(copies) + 1))
            and 4700 < len(copies) < 5300
        )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, small_data):
    plan = explain_plan(queries.source_mixture(spark, small_data))
    assert (
        plan.count(") Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    )


@pytest.mark.parametrize(
    "weights, epochs", [({"web": -1}, 1), ({"absent": 1}, 1), ({}, 1), (None, 0)]
)
def test_rejects_invalid_weights_or_epochs(uneven, weights, epochs):
    with pytest.raises(ValueError):
        mixing.mix_sources(uneven, weights, epochs=epochs)


def test_preserves_columns_of_edge_case_rows(odd_docs):
    mixed = mixing.mix_sources(
        odd_docs.withColumn("Copy", lit("mine")), exponent=1, epochs=15
    )
    assert mixed.columns == [*odd_docs.columns, *mixing.ADDED_COLUMNS]
    assert_same_rows(mixed.where("copy = 1").drop(*mixing.ADDED_COLUMNS), odd_docs)


def test_handles_empty_input(no_docs):
    assert mixing.mix_sources(no_docs).isEmpty()
