from collections import Counter

import numpy as np
import pytest

from duebook.llm import language_id, queries
from duebook.llm.gru import PADDING, ByteTagger
from duebook.operators.frames import constant_table
from tests.llm.corpus import (
    DOCUMENTS,
    LONG_TEXT,
    EDGE_CASE_IDS,
    collect_by_doc_id,
    make_documents,
    read_input_table,
    random_text,
)
from tests.support import collect_sorted_rows


def to_synthetic_language(text):
    """Reverse the text to simulate a second language that differs only in character order."""
    return text[::-1]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            (n, random_text(n), "fwd", None)
            if n % 4
            else (n, to_synthetic_language(random_text(n)), "rev", None)
        )
        for n in range(40)
    ]
    return language_id.fit_language_model(
        constant_table(spark, rows, DOCUMENTS), window=32, steps=120
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger.untrained(3, 2, rng, np.float64)
    symbols = np.array([[5, 9, 200], [9, 5, 7], [1, PADDING, 5], [5, PADDING, PADDING]])
    labels = np.array([0, 1, 1])
    for weight, gradient in zip(tagger.weights, tagger.gradients(symbols, labels)[1]):
        step = 1e-6 * rng.normal(size=weight.shape)
        weight += step
        loss_plus = tagger.gradients(symbols, labels)[0]
        weight -= 2 * step
        loss_minus = tagger.gradients(symbols, labels)[0]
        weight += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-6
        )


def test_tagger_is_bidirectional_and_ignores_padding():
    tagger = ByteTagger.untrained(4, 3, np.random.default_rng(0), np.float64)
    sequences = [1, 2, 3], [1, 2, 3, PADDING], [9, 2, 3], [1, 2, 9]
    middle_probs = [
        tagger.probabilities(np.array(sequence)[:, None])[1] for sequence in sequences
    ]
    assert [np.allclose(middle_probs[0], probs) for probs in middle_probs[1:]] == [
        True,
        False,
        False,
    ]


def test_held_out_accuracy_exceeds_threshold(spark, medium_data):
    predictions = (
        queries.document_languages(spark, medium_data)
        .toPandas()
        .merge(read_input_table(medium_data, "documents"))
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == 1000
        and 200 < len(held_out) < 300
        and predictions.score.between(0, 1).all()
    )
    assert (held_out.lang_pred == held_out.lang).groupby(
        held_out.lang
    ).mean().min() > 0.95


def test_pools_probabilities_over_entire_long_text(spark, model):
    text = random_text(1, 2000) + " " + to_synthetic_language(random_text(2, 6000))
    prediction = language_id.identify_languages(
        make_documents(spark, [text]), model
    ).first()
    assert prediction.lang_pred == "rev" and prediction.probabilities == pytest.approx(
        {"fwd": 0.25, "rev": 0.75}, abs=0.03
    )


def test_spans_split_at_language_boundaries(spark, model):
    prefix = random_text(1, 64) + " "
    docs = make_documents(
        spark,
        [
            None,
            prefix + to_synthetic_language(random_text(2, 64)),
            to_synthetic_language(random_text(3, 64)),
            "",
        ],
    )
    spans = collect_sorted_rows(language_id.language_spans(docs, model))
    assert spans == [(1, "fwd", 0, 448), (1, "rev", 448, 895), (2, "rev", 0, 447)]


def test_handles_edge_case_rows(spark, model, odd_docs):
    predictions = language_id.identify_languages(odd_docs, model).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(EDGE_CASE_IDS)
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(1, 0), (2, 0), (3, 0), (None, 0)}
    extra_predictions = collect_by_doc_id(
        language_id.identify_languages(
            make_documents(spark, ["12 + 3 = 😀", "語", LONG_TEXT]), model
        )
    )
    assert (
        extra_predictions[0].lang_pred == "und"
        and extra_predictions[1].lang_pred in model.languages
        and extra_predictions[2].lang_pred == "fwd"
    )
    assert language_id.fit_language_model(odd_docs, steps=2).languages == ("en", "es")


def test_predicts_undetermined_when_training_data_is_empty(spark, no_docs):
    model = language_id.fit_language_model(no_docs)
    assert language_id.identify_languages(
        make_documents(spark, ["word"]), model
    ).first()[1:3] == ("und", 0)
    assert language_id.identify_languages(no_docs, model).isEmpty()
