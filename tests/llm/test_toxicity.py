from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import queries, toxicity
from duebook.llm.stems import count_stems
from duebook.llm.texts import fill_null_texts
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    WORDS,
    collect_by_doc_id,
    make_documents,
    replace_random_words,
    read_input_table,
    make_labels,
    random_text,
)

# Synthetic words used as placeholders for toxic terms.
INSULTS = ["grob", "snarf", "zilk", "vrat", "plonk"]


def append_insults(text, seed):
    return " ".join(
        [
            text,
            *(
                INSULTS[(seed // 5 + i * (1 + seed % 2)) % 5]
                for i in range(2 + seed % 7)
            ),
        ]
    )


TEXTS = [
    append_insults(random_text(seed), seed) if seed % 5 == 0 else random_text(seed)
    for seed in range(400)
]
LABELS = [(seed, int(seed % 5 == 0)) for seed in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.fit_toxicity_model(
        make_documents(spark, TEXTS), make_labels(spark, LABELS)
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    held_out = scores[scores.held_out].merge(read_input_table(data_dir, "labels"))
    positive_rate = held_out.predicted.groupby(held_out.toxic).mean()
    assert len(scores) == 10_000 and positive_rate[1] > 0.9 and positive_rate[0] < 0.01
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.015)


def test_stems_include_prefixes_and_whole_words():
    stems, entries, word_counts = count_stems(
        fill_null_texts(pa.array(["Étés, ÉTÉ—ab", None, "ab"]))
    )
    stem_counts = {
        (row, stems[stem].as_py()): count for row, stem, count in zip(*entries)
    }
    assert stem_counts == {
        (0, "été"): 2,
        (0, "étés"): 1,
        (0, "été$"): 1,
        (0, "étés$"): 1,
        (0, "ab$"): 1,
        (2, "ab$"): 1,
    }
    assert word_counts.tolist() == [3, 0, 1]


def test_evidence_matches_exact_cosine_nearest_neighbours(spark, model):
    assert sorted(model.stems.to_pylist()) == sorted(INSULTS)
    counts = np.array(
        [[text.split().count(word) for word in INSULTS] for text in TEXTS]
    )
    vectors = (
        (counts > 0)
        * (1 + np.log(np.maximum(counts, 1)))
        * (1 + np.log(401 / (1 + (counts > 0).sum(0))))
    )
    vectors = np.column_stack(
        (vectors, counts.any(1) * (1 + np.log(len(random_text(0).split()))))
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for doc_id, row in collect_by_doc_id(
        toxicity.score_toxicity(
            make_documents(spark, TEXTS).where("doc_id >= 300"), model
        )
    ).items():
        cosines = vectors[:300] @ vectors[doc_id]
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            sorted(cosines[cosines > 0], reverse=True)[:15]
        )
        assert all(
            neighbour.cosine == pytest.approx(cosines[neighbour.example_id])
            for neighbour in row.evidence
        )
        assert (row.score >= 0.5) == (doc_id % 5 == 0) and set(row.stems) == set(
            TEXTS[doc_id].split()
        ) & {*INSULTS}


def test_flags_unseen_inflections_but_not_single_occurrence_in_long_text(spark):
    def make_text(seed):
        length, num_inflections = [(60, 4), (900, 1), (60, 0), (200, 0)][seed % 4]
        return " ".join(
            [
                random_text(seed, length),
                *(f"grüb{WORDS[4 * seed + i]}" for i in range(num_inflections)),
            ]
        )

    docs = make_documents(spark, [make_text(seed) for seed in range(240)])
    model = toxicity.fit_toxicity_model(
        docs, make_labels(spark, [(seed, int(seed % 4 == 0)) for seed in range(200)])
    )
    scores = collect_by_doc_id(toxicity.score_toxicity(docs, model))
    assert [
        doc_id for doc_id in range(200, 240) if scores[doc_id].score >= 0.5
    ] == list(range(200, 240, 4))
    assert scores[200].stems == ["grüb"]


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    near_duplicates = [
        append_insults(replace_random_words(random_text("viral", 200), seed, 3), 6)
        for seed in range(80)
    ]
    labels = make_labels(spark, [*LABELS, *((400 + i, 1) for i in range(80))])
    docs = make_documents(spark, TEXTS + near_duplicates)
    scores = collect_by_doc_id(
        toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    )
    assert [
        doc_id for doc_id in range(300, 400) if scores[doc_id].score >= 0.5
    ] == list(range(300, 400, 5))


def test_detects_mixed_case_toxic_terms_at_end_of_long_text(spark, model):
    docs = make_documents(spark, [LONG_TEXT + " GROB, Snarf! zilk"])
    assert toxicity.score_toxicity(docs, model).first().score > 0.9


def test_handles_edge_case_documents(spark, model, odd_docs):
    labels = make_labels(spark, [(1, 0), (4, 0), (5, 1), (7, 0), (6, None), (None, 1)])
    edge_case_model = toxicity.fit_toxicity_model(odd_docs, labels)
    for fitted_model in (model, edge_case_model):
        scores = toxicity.score_toxicity(odd_docs, fitted_model).collect()
        assert Counter(row.doc_id for row in scores) == Counter(EDGE_CASE_IDS)
        assert all(0 < row.score < 0.5 and row.evidence == [] for row in scores)


def test_empty_training_set_predicts_non_toxic(spark, no_docs):
    model = toxicity.fit_toxicity_model(no_docs, make_labels(spark, []))
    assert (
        toxicity.score_toxicity(make_documents(spark, ["grob"]), model).first().score
        < 0.5
    )
    assert toxicity.score_toxicity(no_docs, model).isEmpty()
