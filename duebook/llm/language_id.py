"""Language identification by pooling the per-byte predictions of a bidirectional recurrent network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, map_from_arrays

from duebook.llm.arrays import (
    RaggedArray,
    list_column,
    ragged_ranges,
    run_starts,
    struct_column,
)
from duebook.llm.gru import PADDING, ByteTagger
from duebook.llm.tasks import apply_text_udf
from duebook.llm.texts import fill_null_texts, utf8_bytes
from duebook.llm.training import collect_sample, labelled_sample

UNDETERMINED = "und"
# Windows per inference batch: large enough to amortise Python overhead, small enough to fit in the CPU cache.
LANES = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier that processes each full text in consecutive windows of ``window`` bytes."""

    languages: tuple[str, ...]
    tagger: ByteTagger
    window: int

    def pooled(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return probabilities averaged over each text's bytes, with shape (texts, languages)."""
        encoded = utf8_bytes(texts)
        windows = self._windows(encoded)
        sums = np.zeros((len(windows.values), len(self.languages)))
        for batch_slice, _, mask, probabilities in self._run(encoded, windows):
            sums[batch_slice] = (probabilities * mask[:, None]).sum(0).T
        return np.minimum(
            windows.with_values(sums).sums() / np.maximum(encoded.lengths, 1)[:, None],
            1.0,
        )

    def byte_labels(self, texts: pa.LargeStringArray) -> RaggedArray:
        """Return the most likely language of each byte, as an index into ``languages``."""
        encoded = utf8_bytes(texts)
        labels = np.zeros(len(encoded.values), np.int32)
        for _, positions, mask, probabilities in self._run(
            encoded, self._windows(encoded)
        ):
            labels[positions[mask]] = probabilities.argmax(1)[mask]
        return encoded.with_values(labels)

    def _windows(self, encoded: RaggedArray) -> RaggedArray:
        """Return the start offsets of each text's windows."""
        indices = ragged_ranges(
            np.zeros(len(encoded), np.int64), -(-encoded.lengths // self.window)
        )
        return indices.with_values(
            encoded.offsets[indices.owners()] + indices.values * self.window
        )

    def _run(
        self, encoded: RaggedArray, windows: RaggedArray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        ends = encoded.offsets[windows.owners() + 1]
        for start in range(0, len(ends), LANES):
            batch_slice = slice(start, start + LANES)
            positions, symbols = _read_windows(
                encoded, windows.values[batch_slice], ends[batch_slice], self.window
            )
            yield batch_slice, positions, symbols != PADDING, self.tagger.probabilities(
                symbols
            )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 4_000,
    max_bytes: int = 32 << 20,
    hidden_size: int = 12,
    window: int = 96,
    steps: int = 250,
    batch_size: int = 48,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> LanguageModel:
    """Train on a class-balanced sample of ``text`` and ``lang``, up to ``max_examples`` documents and ``max_bytes``.

    Each step samples ``batch_size`` windows from anywhere in these texts, and every byte is labelled with its
    document's language. Rows with no id, language or letters are skipped, and duplicate ids count once. If no
    training data remains, the model predicts only ``und``.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = collect_sample(
        labelled_sample(docs, labels, max_examples, seed, even=True), max_bytes
    )
    sample = sample.filter(_has_letter(fill_null_texts(sample["text"]))).sort_by(
        "label"
    )
    languages, class_sizes = np.unique(sample["label"].to_numpy(), return_counts=True)
    rng = np.random.default_rng(seed)
    if not len(languages):
        return LanguageModel((UNDETERMINED,), ByteTagger.untrained(1, 1, rng), window)
    encoded = utf8_bytes(fill_null_texts(sample["text"]))
    class_offsets = np.cumsum(class_sizes) - class_sizes

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        targets = rng.integers(len(languages), size=batch_size)
        rows = class_offsets[targets] + rng.integers(class_sizes[targets])
        starts = (
            encoded.offsets[rows]
            + rng.integers(-(-encoded.lengths[rows] // window)) * window
        )
        return (
            _read_windows(encoded, starts, encoded.offsets[rows + 1], window)[1],
            targets,
        )

    tagger = ByteTagger.untrained(hidden_size, len(languages), rng)
    tagger.train(sample_batch, steps, learning_rate)
    return LanguageModel(tuple(languages), tagger, window)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, its pooled probability ``score`` and ``probabilities`` by language.

    A text that is null or has no letters is labelled ``und`` with score 0. Long texts are not truncated. Ties are
    broken alphabetically. Each row is classified on its text alone, so null ids and duplicate rows pass through and
    other columns are ignored. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify(texts: pa.LargeStringArray) -> pa.Array:
        pooled = broadcast_model.value.pooled(texts)
        labels = np.where(
            _has_letter(texts),
            np.array(broadcast_model.value.languages)[pooled.argmax(1)],
            UNDETERMINED,
        )
        return struct_column(
            lang_pred=pa.array(labels, pa.string()),
            score=np.where(labels == UNDETERMINED, 0.0, pooled.max(1)),
            pooled=list_column(
                np.arange(len(texts) + 1) * pooled.shape[1], pa.array(pooled.ravel())
            ),
        )

    prediction = apply_text_udf(
        classify, "struct<lang_pred: string, score: double, pooled: array<double>>"
    )
    by_language = map_from_arrays(lit(list(model.languages)), "verdict.pooled").alias(
        "probabilities"
    )
    classified = docs.select("doc_id", prediction.alias("verdict"))
    return classified.select(
        "doc_id", "verdict.lang_pred", "verdict.score", by_language
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Split texts into single-language spans: ``doc_id``, ``lang`` and zero-based byte offsets ``start`` and ``end``.

    The spans cover each text without gaps. A null or empty text produces no spans.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def extract_spans(texts: pa.LargeStringArray) -> pa.Array:
        labels = broadcast_model.value.byte_labels(texts)
        starts = np.union1d(run_starts(labels.values), labels.firsts)
        text_offsets = labels.offsets[
            np.searchsorted(labels.offsets, starts, side="right") - 1
        ]
        spans = struct_column(
            lang=pa.array(broadcast_model.value.languages).take(labels.values[starts]),
            start=starts - text_offsets,
            end=np.append(starts, len(labels.values))[1:] - text_offsets,
        )
        return list_column(np.searchsorted(starts, labels.offsets), spans)

    return docs.select(
        "doc_id",
        inline(
            apply_text_udf(
                extract_spans, "array<struct<lang: string, start: long, end: long>>"
            )
        ),
    )


def _read_windows(
    encoded: RaggedArray, starts: np.ndarray, ends: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return byte positions and symbols with shape (time, batch). Symbols are padded past the end of each text."""
    positions = starts + np.arange(window)[:, None]
    return positions, np.where(
        positions < ends, encoded.values.take(positions, mode="clip"), np.int16(PADDING)
    )


def _has_letter(texts: pa.LargeStringArray) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
