from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import quality, queries
from duebook.llm.arrays import softmax
from duebook.llm.texts import fill_null_texts
from duebook.llm.training import collect_sample, labelled_sample
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    collect_by_doc_id,
    make_documents,
    read_input_table,
    make_labels,
    random_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def corrupt_text(text):
    """Simulate low-quality text by uppercasing it and inserting exclamation marks."""
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark,
        [
            random_text(seed) if seed % 3 else corrupt_text(random_text(seed))
            for seed in range(60)
        ],
    )
    return quality.fit_quality_model(
        docs, make_labels(spark, [(seed, int(seed % 3 > 0)) for seed in range(60)])
    )


def test_held_out_accuracy_exceeds_threshold(spark, medium_data):
    scores = queries.quality_scores(spark, medium_data).toPandas()
    held_out = scores[scores.held_out].merge(read_input_table(medium_data, "labels"))
    assert len(scores) == 1000 and 100 < len(held_out) < 170
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.94


def test_score_is_softmax_of_projected_mean_embedding(spark, model):
    text = f"{random_text(1, 9)} {corrupt_text(random_text(2, 6))}"
    feature_ids = np.concatenate(
        [
            features.values
            for features in model.subwords.of(fill_null_texts(pa.array([text])))
        ]
    )
    expected = softmax(model.embeddings[feature_ids].mean(0) @ model.output)[1]
    scores = collect_by_doc_id(
        quality.score_quality(make_documents(spark, ["x", text, "y"]), model)
    )
    assert scores[1].score == pytest.approx(expected, 1e-4)


def test_character_ngrams_do_not_cross_word_boundaries():
    def count_char_ngrams(*texts):
        return [
            Counter(features.values.tolist())
            for features in quality.SubwordHasher().of(fill_null_texts(pa.array(texts)))
        ][3:]

    assert count_char_ngrams("été  😀x\nb") == count_char_ngrams("été", "😀x", "b")
    assert [counts.total() for counts in count_char_ngrams("été")] == [4, 3, 2]


def test_scores_long_text_without_truncation(spark, model):
    scores = collect_by_doc_id(
        quality.score_quality(
            make_documents(
                spark, [LONG_TEXT, random_text(1, 5000) + corrupt_text(LONG_TEXT)]
            ),
            model,
        )
    )
    assert scores[0].score > 0.9 > 0.1 > scores[1].score


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents(spark, [random_text(seed, 10) for seed in range(50)])
    labels = make_labels(
        spark, [*((n, n % 2) for n in range(200)), (0, 1), (1, 1), (2, None), (None, 1)]
    )
    full_sample = labelled_sample(docs, labels, 100, seed=0)
    assert sorted(collect_by_doc_id(full_sample)) == list(range(1, 50))
    assert_same_rows(
        labelled_sample(docs.repartition(3), labels, 20, seed=0),
        full_sample.orderBy("draw").limit(20),
    )
    assert collect_sample(full_sample, max_bytes=700).num_rows == 10


def test_handles_edge_case_rows(spark, model, odd_docs):
    scores = quality.score_quality(odd_docs, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(EDGE_CASE_IDS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert dict(scores)[1] == dict(scores)[2]
    assert quality.filter_by_quality(odd_docs, model).dtypes == odd_docs.dtypes
    assert quality.filter_by_quality(odd_docs, model).count() == sum(
        row.score >= 0.5 for row in scores
    )

    edge_case_model = quality.fit_quality_model(
        odd_docs,
        make_labels(spark, [(1, 0), (5, 1), (5, 1), (7, 1), (4, 9), (None, 0)]),
    )
    assert {
        row[0]
        for row in collect_sorted_rows(
            quality.filter_by_quality(odd_docs, edge_case_model)
        )
    } & {1, 2, 5, 7} == {5, 7}


def test_scores_are_neutral_unless_trained_on_both_classes(spark, odd_docs, no_docs):
    model = quality.fit_quality_model(no_docs, make_labels(spark, [(1, 0)]))
    assert {row.score for row in quality.score_quality(odd_docs, model).collect()} == {
        0.5
    }
    assert quality.score_quality(no_docs, model).isEmpty()
