import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import collect_list, count, sort_array, spark_partition_id

from duebook.llm import jaccard_join, queries, queries_sql
from duebook.llm.components import connected_components
from duebook.llm.shingles import ShingleSet, JaccardSimilarity, candidate_bitmasks
from duebook.operators.frames import constant_table
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    tokenize_lowercase,
    random_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows, collect_sorted_rows


def shingles(text, n):
    words = tokenize_lowercase(text)
    return {
        tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))
    } - {()}


def brute_force_similar_pairs(texts, similarity):
    sets = [shingles(text, similarity.words) for text in texts]
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= similarity.percent * len(sets[a] | sets[b])
    }


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def make_edge_case_texts():
    """Generate edited, truncated, sliding-window, boilerplate and small-vocabulary texts above and below the similarity thresholds."""
    rng = random.Random(0)
    base = random_text("base", 100)
    words = random_text("strip", 260).split()
    texts = [replace_random_words(base, seed, seed % 5) for seed in range(50)]
    texts += [" ".join(base.split()[offset:]) for offset in range(3, 60, 4)]
    texts += [
        replace_random_words(random_text("absent original", 110), seed, 1 + seed % 3)
        for seed in range(30)
    ]
    texts += [" ".join(words[start : start + 58]) for start in range(0, 200, 6)]
    texts += [
        f"{random_text('notice', 50)} {random_text(seed, seed % 14)}"
        for seed in range(40)
    ]
    texts += [" ".join(rng.choices("aB", k=rng.randrange(50))) for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, batch",
    [
        (JaccardSimilarity(), 256),
        (JaccardSimilarity(), 6),
        (JaccardSimilarity(3, 55), 16),
    ],
)
def test_clusters_match_brute_force(spark, monkeypatch, similarity, batch):
    monkeypatch.setattr(jaccard_join, "SETS_PER_BATCH", batch)
    texts = make_edge_case_texts()
    component_ids = brute_force_components(
        range(len(texts)), brute_force_similar_pairs(texts, similarity)
    )
    expected = [
        (doc_id, len(shingles(text, similarity.words)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            jaccard_join.cluster_near_duplicates(
                make_documents(spark, texts), similarity
            )
        )
        == expected
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_BATCH", 700)
    texts = make_edge_case_texts()
    pairs = brute_force_similar_pairs(texts, JaccardSimilarity())
    duplicate_ids = {b for (_, b), jaccard in pairs.items() if jaccard == 1}
    expected = [
        (a, b, j)
        for (a, b), j in pairs.items()
        if a not in duplicate_ids and (j == 1 or b not in duplicate_ids)
    ]
    assert (
        collect_sorted_rows(
            jaccard_join.find_similar_pairs(make_documents(spark, texts))
        )
        == expected
    )
    assert 0.8 in pairs.values()


def test_clusters_match_reference_sql(spark, as_on_a_cluster, medium_data):
    expected = run_corpus_sql(queries_sql.NEAR_DUPLICATE_CLUSTERS_SQL, medium_data)
    assert_same_rows(queries.near_copy_classes(spark, medium_data), expected)


def test_candidates_must_share_prefix_token_in_every_ordering():
    rarest_first = {
        "base": [5, 1, 9, 4, 6],
        "all orders": [5, 1, 9, 3, 7],
        "not when rarest come first": [3, 7, 5, 1, 9],
        "not ascending": [5, 9, -1, -2, 1],
        "not descending": [5, 1, 9, 20, 21],
    }
    sets = [ShingleSet(name, None, 5, tokens) for name, tokens in rarest_first.items()]
    assert [
        bitmask & 1 for bitmask in candidate_bitmasks(sets, JaccardSimilarity())
    ] == [0, 1, 0, 0, 0]


def test_large_cluster_without_original_is_compared_in_bounded_batches(
    spark, monkeypatch
):
    original_compare = jaccard_join._compare
    batch_sizes = []

    def compare_spy(batches, *args):
        batch_sizes.extend(
            row["count"] for row in batches.groupBy("batch").count().collect()
        )
        return original_compare(batches, *args)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    texts = [
        replace_random_words(random_text("popular", 150), seed, 1 + seed % 2)
        for seed in range(3000)
    ]
    clusters = jaccard_join.cluster_near_duplicates(make_documents(spark, texts))
    assert {row.component_id for row in clusters.collect()} == {0}
    assert max(batch_sizes) < 1.5 * jaccard_join.SETS_PER_BATCH and sum(
        batch_sizes
    ) < 3 * len(texts)


def test_counts_hot_token_exactly_without_partition_skew(spark, as_on_a_cluster):
    sets = spark.range(4000).selectExpr(
        "id AS set", "array(-1, id DIV 2, id + 5000) AS tokens"
    )
    shared_tokens = (
        jaccard_join._find_shared_tokens(sets)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert Counter(shared_tokens.holders) == {4000: 4000, 2: 4000}
    assert shared_tokens[shared_tokens.token == -1].task.value_counts().max() < 1000


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100, 140), 40)
    edges = [*pairwise(chain), *((7, leaf) for leaf in range(30)), (50, 50), (None, 3)]
    component_ids = dict(
        connected_components(constant_table(spark, edges, "a long, b long")).collect()
    )
    assert component_ids == dict.fromkeys(range(1, 30), 0) | dict.fromkeys(
        range(101, 140), 100
    )


def test_handles_edge_case_rows(odd_docs):
    assert Counter(
        collect_sorted_rows(jaccard_join.cluster_near_duplicates(odd_docs))
    ) == Counter(
        [
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 56, 5),
            (5, 56, 5),
            (6, 56, 5),
            (7, 56, 7),
            (7, 56, 7),
        ]
        + [(None, 56, None), (None, 0, None), (-9, 169_996, -9)]
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(odd_docs):
    deduped_df = jaccard_join.drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert deduped_df.agg(sort_array(collect_list("doc_id")), count("*")).first() == (
        [-9, 1, 2, 3, 4, 5, 7],
        9,
    )


def test_handles_empty_input(no_docs):
    assert jaccard_join.cluster_near_duplicates(no_docs).isEmpty()
