"""A quality classifier on averaged subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from duebook.llm.arrays import GOLDEN_RATIO_64, RaggedArray, lengths_to_offsets, softmax
from duebook.llm.tasks import apply_text_udf
from duebook.llm.texts import BOUNDARY_HASH, iter_chunks, ngrams, lag_values, words
from duebook.llm.training import collect_sample, labelled_sample

_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)
_TRAINING_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class SubwordHasher:
    """Feature hasher for an embedding table with ``2 ** bits`` rows. Case is preserved because it signals quality."""

    bits: int = 19
    shortest: int = 2
    longest: int = 4

    def of(self, texts: pa.LargeStringArray) -> Iterator[RaggedArray]:
        """Yield each text's embedding indices by feature type: end of text, words, bigrams and character n-grams."""
        yield RaggedArray(
            self._row(np.full(len(texts), BOUNDARY_HASH)), np.arange(len(texts) + 1)
        )
        tokens = words(texts)
        unigrams, bigrams = ngrams(tokens, 2)
        # Map all repeated-word bigrams to one feature, so that repetition is also detected for unseen words.
        bigrams[unigrams == lag_values(tokens, BOUNDARY_HASH)] = GOLDEN_RATIO_64
        yield tokens.with_values(self._row(unigrams))
        yield tokens.with_values(self._row(bigrams))
        yield from self._character_grams(texts)

    def _character_grams(self, texts: pa.LargeStringArray) -> Iterator[RaggedArray]:
        """Yield the hashed character n-grams within each word, padded with a space on both sides."""
        padded = [f" {text} " for text in texts.to_pylist()]
        code_points = np.maximum(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), _SPACE
        )
        offsets = lengths_to_offsets([len(text) for text in padded])
        non_space = code_points != _SPACE
        hashes = code_points * _MULTIPLIER
        valid = non_space
        for length in range(1, self.longest + 1):
            if length > 1:
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
                ) * _MULTIPLIER
            if length == 2:
                valid = non_space[:-1] | non_space[1:]
            elif length > 2:
                valid = valid[:-1] & non_space[length - 2 : -1]
            if length >= self.shortest:
                yield RaggedArray(hashes >> (32 - self.bits), offsets).where(valid)

    def _row(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.uint32)


@dataclass(frozen=True)
class QualityModel:
    """The embedding table and the softmax layer. Their size depends on the hyperparameters, not on the data."""

    subwords: SubwordHasher
    embeddings: np.ndarray
    output: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    max_bytes: int = 24 << 20,
    hasher: SubwordHasher = SubwordHasher(),
    dimensions: int = 8,
    max_steps: int = 24_000,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train on ``labels.label`` (1 good, 0 poor), using at most ``max_examples`` whole documents and ``max_bytes``.

    Stochastic gradient descent processes one document at a time, in shuffled epochs, and stops after ``max_steps``
    steps or 100 epochs. Null, conflicting and non-binary labels are ignored. Training is skipped unless both classes
    are present: every text then scores 0.5 and passes the default threshold.
    """
    valid_labels = labels.where(col("label").isin(0, 1))
    targets, bags = _build_training_examples(
        collect_sample(
            labelled_sample(docs, valid_labels, max_examples, seed), max_bytes
        ),
        hasher,
    )
    # Arrow would otherwise retain the texts' memory for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << hasher.bits, dimensions), np.float32)
    model = QualityModel(
        hasher, embeddings, rng.normal(0, 1, (dimensions, 2)).astype(np.float32)
    )
    if len(set(targets)) == 2:
        epochs = [
            rng.permutation(len(bags))
            for _ in range(min(100, -(-max_steps // len(bags))))
        ]
        order = np.concatenate(epochs)[:max_steps]
        for step, example_idx in enumerate(order):
            _sgd_step(
                model,
                *bags[example_idx],
                targets[example_idx],
                learning_rate * (1 - step / len(order)),
            )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is of good quality.

    Null text is scored as an empty string, which has only the end-of-text feature. Scores depend on the text alone, so
    null ids and duplicate rows pass through and other columns are ignored. Empty input gives an empty result.
    """
    return docs.select("doc_id", _quality_score(docs, model).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all their columns and without a shuffle."""
    return docs.where(_quality_score(docs, model) >= threshold)


def _quality_score(docs: DataFrame, model: QualityModel) -> Column:
    # Averaging and the output layer are both linear, so the embeddings can be projected through that layer up front.
    # A two-class softmax then needs only the difference of the logits.
    logit_diffs = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    logit_diffs_bc = docs.sparkSession.sparkContext.broadcast(logit_diffs)
    hasher = model.subwords

    def predict_proba(texts: pa.LargeStringArray) -> pa.Array:
        logit_sums, feature_counts = np.zeros((2, len(texts)))
        for feature_ids in hasher.of(texts):
            logit_sums += feature_ids.with_values(
                logit_diffs_bc.value.take(feature_ids.values)
            ).sums()
            feature_counts += feature_ids.lengths
        return pa.array(0.5 + 0.5 * np.tanh(logit_sums / feature_counts / 2))

    return apply_text_udf(predict_proba, "double")


def _build_training_examples(
    sample: pa.Table, hasher: SubwordHasher
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    bags = [
        bag
        for chunk in iter_chunks(sample["text"], _TRAINING_CHUNK_BYTES)
        for bag in _encode_feature_bags(chunk, hasher)
    ]
    return sample["label"].to_numpy().astype(int), bags


def _encode_feature_bags(
    texts: pa.LargeStringArray, hasher: SubwordHasher
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's delta-encoded distinct feature ids and their counts, in the smallest dtypes that fit."""
    for features_by_type in zip(*hasher.of(texts)):
        feature_ids, counts = np.unique(
            np.concatenate(features_by_type), return_counts=True
        )
        yield tuple(
            values.astype(np.min_scalar_type(values.max()))
            for values in (np.diff(feature_ids, prepend=0), counts)
        )


def _sgd_step(
    model: QualityModel,
    id_deltas: np.ndarray,
    counts: np.ndarray,
    target: int,
    learning_rate: float,
) -> None:
    feature_ids = np.cumsum(id_deltas, dtype=np.intp)
    weights = (counts / counts.sum()).astype(np.float32)
    vectors = model.embeddings.take(feature_ids, axis=0)
    mean = weights @ vectors
    error = softmax(mean @ model.output)
    error[target] -= 1
    error *= learning_rate
    model.embeddings[feature_ids] = vectors - np.outer(weights, model.output @ error)
    model.output[:] -= np.outer(mean, error) / (1 + mean @ mean)
