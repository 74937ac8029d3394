import math
import random
from collections import Counter

import numpy as np
import pytest

from duebook.llm import lm_scoring, queries, queries_sql
from duebook.llm.arrays import RaggedArray, mix64, lengths_to_offsets
from duebook.llm.bloom_filter import LogFrequencyCode
from duebook.llm.lm_scoring import NgramSettings, fit_ngram_model, score_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    tokenize_lowercase,
    random_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_bloom_filter_never_underestimates_and_rarely_overestimates_quantised_counts():
    code = LogFrequencyCode()
    keys = mix64(np.arange(40_000, dtype=np.uint64))
    counts = np.append(
        np.random.default_rng(0).zipf(1.6, 19_999), [10**12, *[0] * 20_000]
    )
    filter_words = code.build(keys[counts > 0], counts[counts > 0])
    estimates = code.counts(
        RaggedArray(filter_words, lengths_to_offsets([len(filter_words)])),
        np.zeros(len(keys), int),
        keys,
    )
    assert (estimates >= counts / math.sqrt(2)).all()
    assert np.mean(estimates > counts * math.sqrt(2)) < 0.025


def test_scores_match_reference_model_with_quantised_counts(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("a b C c é".split(), k=rng.randrange(12)))
        for _ in range(40)
    ] + ["never seen a"]
    padded = [("", *tokenize_lowercase(text), "") for text in texts]
    histories = [
        tokens[:end] for tokens in padded[:30] for end in range(2, len(tokens) + 1)
    ]
    counts = Counter(
        history[-n:] for history in histories for n in (1, 2, 3) if n <= len(history)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def quantised_count(ngram):
        lower_bound = 2 ** counts[ngram].bit_length() // 2
        return math.sqrt(lower_bound * max(2 * lower_bound - 1, 0))

    def probability(ngram):
        if len(ngram) == 1:
            return (quantised_count(ngram) + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
        context_count = 30 if ngram[:-1] == ("",) else quantised_count(ngram[:-1])
        return (quantised_count(ngram) + 3 * probability(ngram[1:])) / (
            context_count + 3
        )

    docs = make_documents(spark, texts)
    model = fit_ngram_model(
        docs.where("doc_id < 30"),
        NgramSettings(3, 3.0, LogFrequencyCode(bits_per_event=2000)),
    )
    expected = [
        sum(
            math.log10(probability(tokens[:end][-3:]))
            for end in range(2, len(tokens) + 1)
        )
        for tokens in padded
    ]
    assert [
        row[4] for row in collect_sorted_rows(score_texts(docs, model))
    ] == pytest.approx(expected)


def test_baseline_matches_reference_sql_and_model_outperforms_it_on_held_out_data(
    spark, medium_data
):
    scores = queries.language_model_scores(spark, medium_data).toArrow()
    expected = run_corpus_sql(queries_sql.BASELINE_SCORES_SQL, medium_data)
    assert_same_rows(scores.drop_columns(["score", "perplexity"]), expected)
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_word_order_affects_model_but_not_baseline(spark):
    model = fit_ngram_model(make_documents(spark, [random_text(1, 500)] * 4))
    scores = collect_by_doc_id(
        score_texts(
            make_documents(
                spark, [random_text(1), " ".join(reversed(random_text(1).split()))]
            ),
            model,
        )
    )
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[0].perplexity < scores[1].perplexity / 2


def test_scores_are_unchanged_when_model_is_too_large_to_broadcast(
    spark, odd_docs, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "TEXT_BYTES_PER_SHARD", 10)
    model = fit_ngram_model(odd_docs.where("doc_id BETWEEN 1 AND 6"))
    assert model.totals.shards > model.table.count() > 50
    expected = collect_sorted_rows(score_texts(odd_docs, model))
    monkeypatch.setattr(spark.sparkContext, "broadcast", None)
    assert (
        collect_sorted_rows(score_texts(odd_docs, model, max_broadcast_bytes=0))
        == expected
    )


def test_handles_edge_case_rows(odd_docs):
    model = fit_ngram_model(odd_docs)
    scores = score_texts(odd_docs, model).collect()
    expected = [
        (doc_id, len(tokenize_lowercase(text)) + 1)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter(row[:2] for row in scores) == Counter(expected)
    assert model.totals.tokens == sum(row.n_known for row in scores)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_handles_empty_training_data(spark, no_docs):
    model = fit_ngram_model(no_docs)
    assert collect_sorted_rows(score_texts(make_documents(spark, ["a b"]), model)) == [
        (0, 3, 0, 0, 0, 1)
    ]
    assert score_texts(no_docs, model).isEmpty()
