"""Detect benchmark contamination in training texts using BM25 retrieval followed by n-gram overlap verification.

Benchmark items are split into chunks and indexed. Each text is split into passages of twice the chunk length with 50%
overlap, so any copied chunk falls entirely within one passage. A long verbatim match may cover too little of any chunk
to retrieve it, so long n-grams are also looked up directly. Matching ignores case and punctuation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    isnotnull,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from duebook.llm.arrays import (
    RaggedArray,
    find_sorted,
    list_column,
    ragged_ranges,
    run_starts,
    struct_column,
)
from duebook.llm.block_max import BlockMaxIndex, SparseMatrix
from duebook.llm.frames import stage_lookup_table, text_hash, exclude_docs
from duebook.llm.tasks import apply_text_udf
from duebook.llm.texts import fill_null_texts, ngrams, tokenize_terms
from duebook.llm.vocabulary import Vocabulary, document_frequencies
from duebook.operators.frames import union_all
from duebook.operators.sizing import MEGABYTE
from duebook.sources.workspace import materialise

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
BLOCK_SIZE = 4
# Benchmarks with more text than this are indexed in shards, each broadcast for one pass over the corpus.
MAX_INDEX_TEXT_BYTES = 8 * MEGABYTE


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a text contains a benchmark item.

    A passage retrieves a chunk of at most ``piece_words`` words if it reaches ``retrieval_share`` of the chunk's BM25
    score against itself. Chunks under half that length require twice the share. An item's word is *matched* if it is in
    an n-gram of ``run_words`` words that also occurs in the text near a candidate passage; a shorter question or answer
    must match in full. A text is contaminated if it matches ``overlap`` of all the item's words, or
    ``question_overlap`` of a question with at least ``question_words`` words. It is also contaminated, regardless of
    retrieval, if it contains any ``verbatim_words`` consecutive words of the item.
    """

    piece_words: int = 32
    retrieval_share: float = 0.4
    run_words: int = 5
    overlap: float = 0.5
    question_overlap: float = 0.8
    question_words: int = 8
    verbatim_words: int = 13


@dataclass(frozen=True)
class ItemIndex:
    """Tokenized benchmark items and a BM25 index, with weights scaled so that every chunk's threshold is 1.

    ``runs`` maps the hash of each n-gram of ``verbatim_words`` words (rows) to the items containing it (columns).
    """

    rule: ContaminationRule
    item_ids: pa.Array
    words: RaggedArray
    question_lengths: np.ndarray
    vocabulary: Vocabulary
    postings: BlockMaxIndex
    piece_items: np.ndarray
    thresholds: np.ndarray
    runs: SparseMatrix

    def retrieve(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage start offset, item index and BM25 score of each passage-chunk pair meeting the threshold."""
        stride = self.rule.piece_words
        passage_idx = ragged_ranges(
            np.zeros(len(texts), np.int64),
            np.maximum(-(-texts.lengths // stride) - 1, 1),
        )
        starts = texts.offsets[passage_idx.owners()] + passage_idx.values * stride
        ends = np.minimum(starts + 2 * stride, texts.offsets[passage_idx.owners() + 1])

        term_ids = self.vocabulary.numbers(texts.values)
        in_vocab = np.flatnonzero(term_ids >= 0)
        first, last = np.searchsorted(in_vocab, (starts, ends))
        passages = ragged_ranges(first, last - first)
        rows, columns, _ = SparseMatrix.counting(
            passages.owners(), term_ids[in_vocab][passages.values]
        )
        hits = self.postings.at_least(
            SparseMatrix(rows, columns, np.ones(len(rows))), 1.0
        )
        return (
            starts[hits.rows],
            self.piece_items[hits.columns],
            hits.values * self.thresholds[hits.columns],
        )

    def copied_runs(
        self, texts: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return verbatim n-gram matches between texts and items in the format of ``retrieve``, with NaN scores."""
        starts, hashes = _hash_word_ngrams(texts, self.rule.verbatim_words)
        is_match = find_sorted(self.runs.rows, hashes) >= 0
        hits = self.runs.take_rows(hashes[is_match])
        return (
            starts[is_match][hits.rows],
            hits.columns,
            np.full(len(hits.rows), np.nan),
        )

    def leaks(self, batch: pa.LargeStringArray) -> pa.ListArray:
        """Return the verified benchmark matches for each text."""
        texts = tokenize_terms(batch)
        starts, items, scores = map(
            np.concatenate, zip(self.retrieve(texts), self.copied_runs(texts))
        )
        pair_keys = (
            np.searchsorted(texts.offsets, starts, side="right") - 1
        ) << 32 | items
        order = np.lexsort((starts, pair_keys))
        group_starts = run_starts(pair_keys[order])
        rows, items = pair_keys[order][group_starts] >> 32, items[order][group_starts]
        passages = RaggedArray(starts[order], np.append(group_starts, len(order)))
        counts = [
            self._found(texts[row], pos - texts.offsets[row], item)
            for row, item, pos in zip(rows, items, passages)
        ]
        question_hits, answer_hits = np.reshape(counts, (-1, 2)).T

        rule = self.rule
        question_len = self.question_lengths[items]
        total_len = self.words.lengths[items]
        item_match = question_hits + answer_hits >= np.maximum(
            rule.overlap * total_len, rule.run_words
        )
        question_match = (question_len >= rule.question_words) & (
            question_hits >= rule.question_overlap * question_len
        )
        contaminated = (
            item_match
            | question_match
            | np.logical_or.reduceat(np.isnan(scores[order]), group_starts)
        )
        best_scores = np.fmax.reduceat(scores[order], group_starts)
        verified = struct_column(
            item_id=self.item_ids.take(items),
            bm25=pa.array(best_scores, mask=np.isnan(best_scores)),
            question_overlap=pa.array(
                question_hits / np.maximum(question_len, 1), mask=question_len == 0
            ),
            answer_overlap=pa.array(
                answer_hits / np.maximum(total_len - question_len, 1),
                mask=total_len == question_len,
            ),
        ).filter(contaminated)
        return list_column(
            np.searchsorted(rows[contaminated], np.arange(len(texts) + 1)), verified
        )

    def _found(
        self, text: np.ndarray, passage_starts: np.ndarray, item_idx: int
    ) -> list[int]:
        """Count the question words and answer words matched in the text near the given passages."""
        words = self.words[item_idx]
        ngram_size = self.rule.run_words
        starts = np.maximum(passage_starts - len(words), 0)
        ends = np.minimum(
            passage_starts + 2 * self.rule.piece_words + len(words), len(text)
        )
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        starts = starts[np.append(0, gaps + 1)]
        ends = ends[np.append(gaps, -1)]
        windows = ragged_ranges(starts, ends - starts)
        text_ngrams = ngrams(windows.with_values(text[windows.values]), ngram_size)

        fields = RaggedArray(
            words, np.array([0, self.question_lengths[item_idx], len(words)])
        )
        item_ngrams = ngrams(fields, ngram_size)
        counts = [0, 0]
        for field in np.flatnonzero(fields.lengths):
            n = min(ngram_size, fields.lengths[field])
            is_match = (
                find_sorted(
                    np.sort(text_ngrams[n - 1]),
                    fields.with_values(item_ngrams[n - 1])[field][n - 1 :],
                )
                >= 0
            )
            counts[field] = np.count_nonzero(np.convolve(is_match, np.ones(n)))
        return counts


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each ``item_id``'s ``text`` into ``question`` and ``answer``, the last sentence if there are several."""
    question = regexp_extract("text", r"(?s)^(.*[.?!:]\s+)\S", 1)
    question = when(question == "", col("text")).otherwise(question)
    answer = substr("text", length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    max_index_bytes: int = MAX_INDEX_TEXT_BYTES,
) -> DataFrame:
    """Match documents to the benchmark ``items`` (``item_id``, ``question``, ``answer``) they contain.

    Returns ``doc_id``, ``text_hash``, ``item_id``, the best ``bm25`` score, and the fractions of words matched as
    ``question_overlap`` and ``answer_overlap``, each null if the item lacks that field. The score is null if the item
    was detected only by a verbatim n-gram match.

    Null texts, questions and answers are treated as empty, and long ones are searched in full. Items with fewer than
    ``run_words`` words are too short to indicate contamination and never match. Duplicate rows and items produce one
    result, and null ids are preserved. Other columns are ignored. Returns no rows if either input is empty.
    """
    question, answer = (coalesce(field, lit("")) for field in ("question", "answer"))
    items = items.select(
        "item_id",
        question.alias("question"),
        concat_ws(" ", question, answer).alias("text"),
    )
    items = materialise(items.distinct())
    n_items, text_bytes = items.agg(
        count("*"), coalesce(F.sum(octet_length("text")), lit(0))
    ).first()
    n_shards = 1 + text_bytes // max_index_bytes
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"array<struct<item_id: {id_type}, bm25: double, question_overlap: double, answer_overlap: double>>"

    def search_shard(shard: int) -> DataFrame:
        shard_items = (
            items.where(pmod(xxhash64("item_id", "text"), n_shards) == shard)
            .toArrow()
            .sort_by("text")
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_item_index(shard_items, items, n_items, rule)
        )
        matches = apply_text_udf(
            lambda texts: broadcast_index.value.leaks(texts), schema
        )
        matches_df = materialise(docs.select("doc_id", text_hash(), inline(matches)))
        broadcast_index.unpersist()
        return matches_df

    return union_all(map(search_shard, range(n_shards))).distinct()


def mark_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``leaks`` (from ``find_contamination``) for each row."""
    details = struct("item_id", "bm25", "question_overlap", "answer_overlap")
    by_document = find_contamination(docs, items, rule).groupBy(
        struct("doc_id", "text_hash").alias("document")
    )
    matches_df = by_document.agg(sort_array(collect_list(details)).alias("leaks"))
    joined = docs.select(struct("doc_id", text_hash()).alias("document")).join(
        matches_df, "document", "left"
    )
    matches = coalesce("leaks", array())
    contaminated = isnotnull("leaks").alias("contaminated")
    return joined.select(
        "document.doc_id",
        contaminated,
        size(matches).alias("n_items"),
        matches.alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    return exclude_docs(
        docs,
        stage_lookup_table(
            find_contamination(docs, items, rule)
            .select("doc_id", "text_hash")
            .distinct()
        ),
    )


def _build_item_index(
    shard_items: pa.Table, all_items: DataFrame, n_items: int, rule: ContaminationRule
) -> ItemIndex:
    """Index one shard of items. Term statistics come from all items, so scores do not depend on the sharding."""
    words = tokenize_terms(fill_null_texts(shard_items["text"]))
    question_lengths = tokenize_terms(fill_null_texts(shard_items["question"])).lengths
    vocabulary = Vocabulary(np.unique(words.values))
    doc_freqs = document_frequencies(
        all_items,
        len(vocabulary),
        lambda texts: vocabulary.frequencies(tokenize_terms(texts)),
    )
    idf = np.log1p((n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))

    chunk_items, chunks = _split_into_pieces(words, question_lengths, rule)
    rows, columns, tf = vocabulary.frequencies(chunks)
    weights = (
        idf[columns]
        * tf
        * (K1 + 1)
        / (tf + K1 * (1 - B + B * chunks.lengths[rows] / rule.piece_words))
    )
    min_ratios = np.where(
        2 * chunks.lengths < rule.piece_words,
        min(2 * rule.retrieval_share, 1),
        rule.retrieval_share,
    )
    thresholds = min_ratios * np.bincount(rows, weights, len(chunks))
    scaled_weights = SparseMatrix(rows, columns, weights / thresholds[rows])
    postings = BlockMaxIndex(scaled_weights, len(chunks), len(vocabulary), BLOCK_SIZE)
    starts, hashes = _hash_word_ngrams(words, rule.verbatim_words)
    ngram_index = SparseMatrix(
        hashes, words.owners()[starts], np.ones(len(starts), bool)
    ).pick(np.argsort(hashes, kind="stable"))
    ngram_index = ngram_index.pick(
        np.union1d(run_starts(ngram_index.rows), run_starts(ngram_index.columns))
    )
    item_ids = shard_items["item_id"].combine_chunks()
    return ItemIndex(
        rule,
        item_ids,
        words,
        question_lengths,
        vocabulary,
        postings,
        chunk_items,
        thresholds,
        ngram_index,
    )


def _hash_word_ngrams(texts: RaggedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of every word n-gram within each text."""
    ends = np.flatnonzero(texts.positions() >= n - 1)
    return ends - (n - 1), ngrams(texts, n)[-1][ends]


def _split_into_pieces(
    words: RaggedArray, question_lengths: np.ndarray, rule: ContaminationRule
) -> tuple[np.ndarray, RaggedArray]:
    """Split each item into equal-sized chunks. A question too short to retrieve its chunk also gets its own.

    Chunks are sorted by length so that those in the same index block have similar weights.
    """
    n_chunks = np.where(
        words.lengths >= rule.run_words, -(-words.lengths // rule.piece_words), 0
    )
    chunk_idx = ragged_ranges(np.zeros(len(words), np.int64), n_chunks)
    item_idx = chunk_idx.owners()
    starts, ends = (
        (chunk_idx.values + step) * words.lengths[item_idx] // n_chunks[item_idx]
        for step in (0, 1)
    )

    is_short = (question_lengths >= rule.question_words) & (
        question_lengths < np.minimum(words.lengths, rule.piece_words)
    )
    short_idx = np.flatnonzero(is_short)
    item_idx, starts = np.concatenate((item_idx, short_idx)), np.concatenate(
        (starts, np.zeros_like(short_idx))
    )
    lengths = np.concatenate((ends, question_lengths[short_idx])) - starts
    order = np.argsort(lengths, kind="stable")
    positions = ragged_ranges((words.offsets[item_idx] + starts)[order], lengths[order])
    return item_idx[order], positions.with_values(words.values[positions.values])
