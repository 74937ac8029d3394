"""Toxicity scoring with k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

A few abusive words barely affect the cosine similarity of two long texts. Only stems associated with the toxic label
are therefore selected as features, as in Yang and Pedersen (1997), and all other words share one extra feature.
Similarity then reflects whether two texts use the same abusive terms at a similar rate. The neighbour search is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    length,
    lit,
    xxhash64,
)

from duebook.llm.arrays import RaggedArray, list_column, struct_column
from duebook.llm.block_max import BlockMaxIndex, SparseMatrix
from duebook.llm.stems import WORD_END, StemCounts, count_stems
from duebook.llm.tasks import apply_text_udf, distribute_library
from duebook.llm.texts import iter_chunks
from duebook.llm.training import labelled_sample
from duebook.llm.vocabulary import document_frequencies
from duebook.sources.workspace import materialise

BLOCK_SIZE = 64
# A stem must occur at least once per this many words to count, as long texts contain almost any stem by chance.
MAX_WORDS_PER_OCCURRENCE = 500
# An example with this many selected stems is considered explained and is excluded when scoring further stems.
EXPLAINED_THRESHOLD = 4
# Smoothing term: each vote is weighted by 1 / (cosine distance + _MIN_DISTANCE).
_MIN_DISTANCE = 0.005
# Prior calibration weights: follow the majority vote, and treat a text without neighbours as clean.
_CALIBRATION_PRIOR = np.array([-2.0, 0.0, 4.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier over indexed examples. ``calibration`` maps neighbour votes to a probability."""

    stems: pa.StringArray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: pa.Array
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray

    def ballots(self, nearest: SparseMatrix, n_texts: int) -> np.ndarray:
        """Return each text's calibration features: intercept, has-neighbours flag and weighted toxic vote share."""
        weights = 1 / (1 - nearest.values + _MIN_DISTANCE)
        totals = np.bincount(nearest.rows, weights, n_texts)
        vote = np.bincount(
            nearest.rows, weights * self.labels[nearest.columns], n_texts
        ) / np.where(totals > 0, totals, 1)
        return np.column_stack((np.ones(n_texts), totals > 0, vote))

    def classify(self, texts: pa.LargeStringArray) -> pa.StructArray:
        """Compute the ``score_toxicity`` output columns for a batch of texts."""
        counts = count_stems(texts, self.stems)
        nearest = self.index.nearest(tfidf_vectors(counts, self.idf), self.neighbours)
        features = self.ballots(nearest, len(texts))
        example_indices = nearest.columns
        evidence = {
            "example_id": self.example_ids.take(example_indices),
            "label": self.labels[example_indices],
        }
        return struct_column(
            score=_sigmoid((features * self.calibration).sum(1)),
            vote=features[:, 2],
            stems=list_column(
                counts.cells.offsets(len(texts)), self.stems.take(counts.cells.columns)
            ),
            evidence=list_column(
                nearest.offsets(len(texts)),
                struct_column(**evidence, cosine=nearest.values),
            ),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 5_000,
    neighbours: int = 15,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to ``labels.label`` (1 toxic, 0 clean) with up to ``max_examples`` documents and ``max_terms`` stems.

    These two limits bound the model's size. Inverse document frequencies are computed over all of ``docs``. Votes are
    calibrated by logistic regression on leave-one-out predictions.

    Null, conflicting and non-binary labels are ignored, and examples are deduplicated by text and label. With no
    examples, every text gets the same score, below 0.5.
    """
    raw_sample = labelled_sample(
        docs, labels.where(col("label").isin(0, 1)), max_examples, seed
    )
    deduped_ids = (
        raw_sample.groupBy(xxhash64("text"), "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    sample = raw_sample.join(broadcast(materialise(deduped_ids)), "doc_id").withColumn(
        "label", col("label").cast("int")
    )

    ids, targets, candidates = _collect_example_counts(
        sample, _find_toxic_stems(sample, max_terms)
    )
    counts = candidates.only(_select_predictive_stems(candidates, targets))
    stems = counts.stems
    doc_freqs = document_frequencies(
        docs, len(stems), lambda texts: count_stems(texts, stems).cells
    )
    idf = 1 + np.log((1 + docs.count()) / (1 + doc_freqs))
    vectors = tfidf_vectors(counts, idf)

    # Sort examples by leading stem, then by length, to keep the block-max bounds tight.
    indexed_rows, row_starts = np.unique(vectors.rows, return_index=True)
    indexed_rows = indexed_rows[
        np.lexsort((counts.words[indexed_rows], vectors.columns[row_starts]))
    ]
    index = BlockMaxIndex(
        vectors.take_rows(indexed_rows), len(indexed_rows), len(stems) + 1, BLOCK_SIZE
    )
    model = ToxicityModel(
        stems,
        idf,
        index,
        ids.take(indexed_rows),
        targets[indexed_rows],
        neighbours,
        _CALIBRATION_PRIOR,
    )

    nearest = index.nearest(vectors, neighbours + 1)
    non_self = nearest.pick(indexed_rows[nearest.columns] != nearest.rows)
    non_self = non_self.pick(
        np.arange(len(non_self.rows)) - np.searchsorted(non_self.rows, non_self.rows)
        < neighbours
    )
    return replace(
        model, calibration=_calibrate(model.ballots(non_self, len(targets)), targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, calibrated probability ``score``, raw ``vote``, ``stems`` and ``evidence``.

    The evidence lists the nearest examples, closest first, as ``example_id``, ``label`` and ``cosine``. Ties are
    broken deterministically. A text with none of the model's stems, such as a null or empty one, has no neighbours
    and gets the base toxicity rate of such examples. Long texts are not truncated. Null ids and duplicate rows
    pass through, other columns are ignored, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    example_type = f"struct<example_id: {docs.schema['doc_id'].dataType.simpleString()}, label: int, cosine: double>"
    schema = f"score double, vote double, stems array<string>, evidence array<{example_type}>"
    prediction = apply_text_udf(
        lambda texts: broadcast_model.value.classify(texts), schema
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def tfidf_vectors(counts: StemCounts, idf: np.ndarray) -> SparseMatrix:
    """Build L2-normalized TF-IDF vectors, with log-scaled term frequencies, for texts that contain a stem.

    The last term pools all out-of-vocabulary words. Nearly every text contains it, so its IDF is fixed at 1.
    """
    tf = counts.cells
    n_matched = np.bincount(tf.rows, tf.values, len(counts.words))
    oov_rows = np.flatnonzero((n_matched > 0) & (n_matched < counts.words))
    tf = SparseMatrix.stacked(
        [
            tf,
            SparseMatrix(
                oov_rows,
                np.full(len(oov_rows), len(idf)),
                (counts.words - n_matched)[oov_rows],
            ),
        ]
    )
    rows, terms, frequencies = tf.pick(np.argsort(tf.rows, kind="stable"))
    weights = (1 + np.log(frequencies)) * np.append(idf, 1)[terms]
    return SparseMatrix(
        rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    )


def _find_toxic_stems(sample: DataFrame, limit: int) -> pa.StringArray:
    """Return the stems significantly associated with toxic examples, by descending score and then length."""
    distribute_library(sample.sparkSession)
    n_docs, n_toxic = sample.agg(count("*"), count_if(col("label") == 1)).first()

    @arrow_udf("double")
    def association_udf(doc_freqs: pa.Array, toxic_freqs: pa.Array) -> pa.Array:
        return pa.array(
            _association_score(
                doc_freqs.to_numpy(), toxic_freqs.to_numpy(), n_docs, n_toxic
            )
        )

    partial_counts = sample.select("text", "label").mapInArrow(
        _count_docs_per_stem, "stem string, users long, toxic long"
    )
    counts = partial_counts.groupBy("stem").agg(
        F.sum("users").alias("users"), F.sum("toxic").alias("toxic")
    )
    scored = counts.where("toxic > 1").select(
        "stem", association_udf("users", "toxic").alias("strength")
    )
    stem_length = length(F.replace("stem", lit(WORD_END)))
    top_stems = (
        scored.orderBy(desc("strength"), desc(stem_length), "stem")
        .limit(limit)
        .toArrow()
    )
    return (
        top_stems["stem"].combine_chunks().filter(top_stems["strength"].to_numpy() > 1)
    )


def _count_docs_per_stem(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in iter_chunks(batch["text"]):
            counts = count_stems(texts)
            rows, stems, _ = _filter_by_term_frequency(counts)
            doc_freqs, toxic_freqs = (
                np.bincount(ids, minlength=len(counts.stems))
                for ids in (stems, stems[labels[rows] == 1])
            )
            yield pa.record_batch(
                {"stem": counts.stems, "users": doc_freqs, "toxic": toxic_freqs}
            ).filter(doc_freqs > 0)
            labels = labels[len(texts) :]


def _filter_by_term_frequency(counts: StemCounts) -> SparseMatrix:
    return counts.cells.pick(
        counts.cells.values * MAX_WORDS_PER_OCCURRENCE
        >= counts.words[counts.cells.rows]
    )


def _association_score(
    doc_freqs: np.ndarray, toxic_freqs: np.ndarray, n_docs: int, n_toxic: int
) -> np.ndarray:
    """Return each stem's log-likelihood ratio in base ``n_docs``, or 0 if it is associated with clean examples.

    Larger samples have more stems that could stand out by chance, so only scores above 1 are significant.
    """

    def log_likelihood(successes, trials):
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(trials, 1))
            for n in (successes, trials - successes)
        )

    split_loglik = log_likelihood(toxic_freqs, doc_freqs) + log_likelihood(
        n_toxic - toxic_freqs, n_docs - doc_freqs
    )
    return (
        (split_loglik - log_likelihood(n_toxic, n_docs))
        / math.log(max(n_docs, 2))
        * (toxic_freqs * n_docs > n_toxic * doc_freqs)
    )


def _collect_example_counts(
    sample: DataFrame, stems: pa.StringArray
) -> tuple[pa.Array, np.ndarray, StemCounts]:
    """Collect example ids, labels and stem counts to the driver. The texts stay on the executors."""

    def count_batch(texts: pa.LargeStringArray) -> pa.Array:
        _, tf, word_counts = count_stems(texts, stems)
        stem_ids, counts = (
            RaggedArray(field, tf.offsets(len(texts))).to_arrow() for field in tf[1:]
        )
        return struct_column(numbers=stem_ids, counts=counts, words=word_counts)

    with_counts = sample.withColumn(
        "cells",
        apply_text_udf(
            count_batch, "numbers array<long>, counts array<long>, words long"
        ),
    )
    examples = (
        with_counts.select("doc_id", "label", "cells.*").toArrow().sort_by("doc_id")
    )
    ids, labels, stem_ids, counts, word_counts = (
        column.combine_chunks() for column in examples.columns
    )
    stems_by_doc = RaggedArray.from_arrow(stem_ids)
    tf = SparseMatrix(
        stems_by_doc.owners(), stems_by_doc.values, counts.flatten().to_numpy()
    )
    return ids, labels.to_numpy(), StemCounts(stems, tf, word_counts.to_numpy())


def _select_predictive_stems(counts: StemCounts, labels: np.ndarray) -> np.ndarray:
    """Greedily select stems, strongest first, that predict toxicity among the examples not yet explained.

    Otherwise every ordinary word in a heavily duplicated toxic text would count as toxic. No word matches more than
    one selected stem. Returns a boolean mask over ``counts.stems``.
    """
    tf = _filter_by_term_frequency(counts)
    stems = counts.stems.to_pylist()
    stem_order = np.argsort(tf.columns, kind="stable")
    postings = RaggedArray(
        tf.rows[stem_order],
        np.searchsorted(tf.columns[stem_order], np.arange(len(stems) + 1)),
    )
    match_counts = np.zeros(len(labels), np.int64)
    selected = []
    for stem, examples in zip(stems, postings):
        is_unexplained = match_counts < EXPLAINED_THRESHOLD
        stem_labels = labels[examples[is_unexplained[examples]]]
        if 2 * stem_labels.sum() <= len(stem_labels) or any(
            stem.startswith(s) or s.startswith(stem) for s in selected
        ):
            continue
        if (
            _association_score(
                len(stem_labels),
                stem_labels.sum(),
                is_unexplained.sum(),
                labels[is_unexplained].sum(),
            )
            > 1
        ):
            selected.append(stem)
            match_counts[examples] += 1
    return np.isin(stems, selected)


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling by Newton's method, with weak L2 regularization towards ``_CALIBRATION_PRIOR``."""
    weights = np.zeros(len(_CALIBRATION_PRIOR))
    l2_penalty = 0.1
    for _ in range(50):
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            features.T @ (labels - predicted)
            - l2_penalty * (weights - _CALIBRATION_PRIOR),
        )
        weights += step / max(1.0, np.abs(step).max())
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
