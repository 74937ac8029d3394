"""Text scoring with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

All training n-grams are counted, without pruning. They are sharded by hash, and each shard gets an independently sized
filter. Each shard also stores exact unigram counts for a baseline score. A model within the size limit is broadcast.
A larger model stays distributed and the lookups are shuffled to its shards, with identical results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
)

from duebook.llm.arrays import (
    RaggedArray,
    find_sorted,
    list_column,
    lengths_to_offsets,
    run_starts,
    struct_column,
    sum_by_key,
)
from duebook.llm.bloom_filter import LogFrequencyCode
from duebook.llm.tasks import apply_text_udf, distribute_library
from duebook.llm.texts import (
    BOUNDARY_HASH,
    iter_chunks,
    fill_null_texts,
    lowercase_words,
    ngrams,
    lag_values,
)
from duebook.operators.frames import union_all
from duebook.operators.sizing import MEGABYTE, get_shuffle_partitions
from duebook.sources.workspace import materialise

TEXT_BYTES_PER_SHARD = 12 * MEGABYTE
# Counts are combined map-side over text chunks of this size, so a frequent n-gram is shuffled once per chunk.
COMBINE_BYTES = 8 * MEGABYTE
MAX_BROADCAST_BYTES = 192 * MEGABYTE
# Number of sequential waves the texts are scored in when the model is too large to broadcast.
WAVES = 4
# Additive smoothing constant for the unigram baseline.
PSEUDO_COUNT = 0.1

_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_SHARD_COLUMNS = ("filter", "words", "word_counts")
# The lowest bit of a key distinguishes unigrams from higher-order n-grams.
_WORD_BIT = np.uint64(1)
# Maps sorted keys to their estimated counts from the filter and, for unigrams, their exact counts.
_Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NgramSettings:
    """N-gram model settings. ``prior`` is the weight of the lower-order estimate, in observations of a context."""

    order: int = 2
    prior: float = 400.0
    code: LogFrequencyCode = LogFrequencyCode()


@dataclass(frozen=True)
class CorpusTotals:
    """Training corpus statistics. ``tokens`` and ``vocabulary`` include the end-of-text token."""

    settings: NgramSettings
    shards: int
    texts: int
    tokens: int
    vocabulary: int
    model_bytes: int


@dataclass(frozen=True)
class NgramModel:
    """``table`` has one row per shard: ``shard``, ``filter``, and the packed ``words`` and ``word_counts``."""

    totals: CorpusTotals
    table: DataFrame


def fit_ngram_model(
    docs: DataFrame, settings: NgramSettings = NgramSettings()
) -> NgramModel:
    """Fit a model on the n-grams of all rows. Tokens are ASCII-lowercased words followed by an end-of-text token.

    A null text is treated as empty and contributes only the end-of-text token. Duplicate rows are each counted.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    n_texts, text_bytes = docs.agg(
        count("*"), coalesce(F.sum(octet_length("text")), lit(0))
    ).first()
    n_shards = 1 + text_bytes * max(1, settings.order - 1) // TEXT_BYTES_PER_SHARD
    chunk_counts = docs.select("text").mapInArrow(
        partial(_count_partition_ngrams, order=settings.order, shards=n_shards),
        "shard long, keys binary, counts binary",
    )

    def build_shard(shard: pa.Table) -> pa.Table:
        partial_counts = _unpack(shard["counts"], np.uint32).astype(np.int64)
        keys, counts = sum_by_key(_unpack(shard["keys"], np.uint64), partial_counts)
        is_word = keys & _WORD_BIT > 0
        arrays = {
            "filter": settings.code.build(keys, counts),
            "words": keys[is_word],
            "word_counts": counts[is_word],
        }
        row = {name: values.tobytes() for name, values in arrays.items()}
        return pa.Table.from_pylist(
            [
                {
                    "shard": shard["shard"][0].as_py(),
                    **row,
                    "tokens": int(counts[is_word].sum()),
                }
            ]
        )

    # Assign shards round-robin, since hash partitioning would give some tasks several shards and others none.
    n_partitions = min(n_shards, get_shuffle_partitions(spark))
    partitioned = chunk_counts.withColumn(
        "shard", col("shard").cast("int")
    ).repartitionById(n_partitions, "shard")
    shard_rows = partitioned.groupBy("shard").applyInArrow(
        build_shard,
        "shard long, filter binary, words binary, word_counts binary, tokens long",
    )
    observation = Observation()
    metrics = [
        F.sum("tokens").alias("tokens"),
        *(F.sum(length(name)).alias(name) for name in ("filter", "words")),
    ]
    table = materialise(shard_rows.observe(observation, *metrics).drop("tokens"))
    n_tokens, filter_bytes, word_bytes = (
        observation.get[name] or 0 for name in ("tokens", "filter", "words")
    )
    totals = CorpusTotals(
        settings,
        n_shards,
        n_texts,
        n_tokens,
        word_bytes // 8,
        filter_bytes + 2 * word_bytes,
    )
    return NgramModel(totals, table)


def score_texts(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the model's log10 probability of the whole text. Each order's estimate is smoothed towards the next
    lower order (MacKay and Peto, 1995). ``base_score`` is the log10 probability under exact unigram counts with
    additive smoothing, and ``n_known`` is the number of in-vocabulary tokens.

    A null or empty text has only the end-of-text token. Each row is scored on its text alone, so null ids and
    duplicate rows pass through and other columns are ignored. Empty input produces empty output. A model trained on
    an empty corpus scores every text as 0.
    """
    totals = model.totals
    if totals.model_bytes <= max_broadcast_bytes:
        broadcast_shards = docs.sparkSession.sparkContext.broadcast(
            _collect_shards(model)
        )
        scores = apply_text_udf(
            lambda texts: _score_chunk(texts, totals, broadcast_shards.value.look_up),
            _SCORES_SCHEMA,
        )
        scored = docs.select("doc_id", scores.alias("scores"))
    else:
        scored = _score_by_shuffle(docs, model)
    return scored.select("doc_id", "scores.*").withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


@dataclass(frozen=True)
class _ShardRange:
    """An in-memory range of consecutive model shards, starting at shard id ``first``."""

    totals: CorpusTotals
    first: int
    filters: RaggedArray
    words: np.ndarray
    word_counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word_indices = np.flatnonzero(keys & _WORD_BIT)
        vocab_indices = find_sorted(self.words, keys[word_indices])
        exact_counts = np.zeros(len(keys), np.int64)
        exact_counts[word_indices[vocab_indices >= 0]] = self.word_counts[
            vocab_indices[vocab_indices >= 0]
        ]
        shard_indices = _shard_ids(keys, self.totals.shards) - self.first
        return (
            self.totals.settings.code.counts(self.filters, shard_indices, keys),
            exact_counts,
        )


def _ngram_keys(
    texts: pa.LargeStringArray, order: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return the tokens and n-gram keys, indexed by order and last token. The start of a text counts as one token."""
    words = lowercase_words(texts)
    tokens = RaggedArray(
        np.insert(words.values, words.offsets[1:], BOUNDARY_HASH),
        lengths_to_offsets(words.lengths + 1),
    )
    keys = np.stack(ngrams(tokens, order)) & ~_WORD_BIT
    keys[0] |= _WORD_BIT
    return tokens, keys


def _has_context(tokens: RaggedArray, order: int) -> np.ndarray:
    """Return a mask of the n-grams that fit within their text, indexed by order and last token."""
    return tokens.positions() + 1 >= np.arange(order)[:, None]


def _shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return each key's shard id. Keys are range-partitioned, so sorted keys are also sorted by shard."""
    return (keys >> np.uint64(33)).astype(np.int64) * shards >> 31


def _pack_by_shard(
    keys: np.ndarray, shards: int, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack sorted keys and their value columns into one row per shard."""
    shard_ids = _shard_ids(keys, shards)
    starts = run_starts(shard_ids)
    packed = {
        name: _pack(values, np.append(starts, len(keys)))
        for name, values in {"keys": keys, **columns}.items()
    }
    return {"shard": pa.array(shard_ids[starts]), **packed}


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = map(pa.py_buffer, ((offsets * values.itemsize).astype(np.int32), values))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _unpack(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _count_partition_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"], COMBINE_BYTES):
            tokenised = (
                _ngram_keys(subchunk, order) for subchunk in iter_chunks(chunk)
            )
            valid_keys = np.concatenate(
                [keys[_has_context(tokens, order)] for tokens, keys in tokenised]
            )
            keys, counts = np.unique(valid_keys, return_counts=True)
            yield pa.record_batch(
                _pack_by_shard(keys, shards, counts=counts.astype(np.uint32))
            )


def _score_chunk(
    texts: pa.LargeStringArray, totals: CorpusTotals, look_up: _Lookup
) -> pa.StructArray:
    settings = totals.settings
    tokens, keys = _ngram_keys(texts, settings.order)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    estimates, exact_counts = look_up(unique_keys)
    counts = estimates[inverse]
    word_counts = exact_counts[inverse[0]]

    smoothed_total = totals.tokens + PSEUDO_COUNT * (totals.vocabulary + 1)
    probability = np.minimum((counts[0] + PSEUDO_COUNT) / smoothed_total, 1.0)
    for n, has_context in enumerate(_has_context(tokens, settings.order)[1:], start=1):
        context_counts = lag_values(tokens.with_values(counts[n - 1]), totals.texts)
        # An n-gram cannot be more frequent than its prefix or suffix. Clamping removes many Bloom false positives.
        counts[n] = np.minimum(counts[n], np.minimum(context_counts, counts[n - 1]))
        smoothed = (counts[n] + settings.prior * probability) / (
            context_counts + settings.prior
        )
        probability = np.where(has_context, smoothed, probability)
    return struct_column(
        n_tokens=tokens.lengths,
        n_known=tokens.with_values(word_counts > 0).sums(np.int64),
        base_score=tokens.with_values(
            np.log10((word_counts + PSEUDO_COUNT) / smoothed_total)
        ).sums(),
        score=tokens.with_values(np.log10(probability)).sums(),
    )


def _collect_shards(model: NgramModel) -> _ShardRange:
    """Collect the shards one partition at a time, so the driver never holds two copies of the model."""
    sizes = np.zeros((2, model.totals.shards), np.int64)
    for shard, *lengths in model.table.select(
        "shard", length("filter"), length("words")
    ).collect():
        sizes[:, shard] = np.array(lengths) // 8
    filters, words, counts = (
        RaggedArray(np.zeros(n.sum(), np.uint64), lengths_to_offsets(n))
        for n in (*sizes, sizes[1])
    )
    for shard, *buffers in model.table.toLocalIterator():
        for target, buffer in zip((filters, words, counts), buffers):
            target[shard][:] = np.frombuffer(buffer, np.uint64)
    # Every worker holds a copy, so downcast the counts to the smallest dtype that fits.
    downcast_counts = counts.values.astype(
        np.min_scalar_type(counts.values.max(initial=0))
    )
    return _ShardRange(model.totals, 0, filters, words.values, downcast_counts)


def _score_by_shuffle(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score texts one wave at a time to limit disk usage, since lookups are several times larger than the texts."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    packed = docs.select("doc_id", "text").mapInArrow(
        _pack_blocks, f"ids array<{id_type}>, texts array<string>"
    )
    id_columns = {
        "block": monotonically_increasing_id(),
        "wave": spark_partition_id() % WAVES,
    }
    blocks = materialise(packed.withColumns(id_columns))
    return union_all(
        materialise(_score_wave(blocks.where(col("wave") == wave), model, id_type))
        for wave in range(WAVES)
    )


def _score_wave(blocks: DataFrame, model: NgramModel, id_type: str) -> DataFrame:
    """Shuffle each block's distinct keys to their shards, join the counts back and score the block's texts."""
    totals = model.totals
    requests = blocks.mapInArrow(
        partial(_build_shard_requests, totals=totals),
        "shard long, keys binary, block long",
    )
    # A shard's model row has a null block, so it sorts first and its requests can be streamed against it.
    combined = requests.unionByName(model.table, allowMissingColumns=True).repartition(
        "shard"
    )
    responses = combined.sortWithinPartitions("shard", "block").mapInArrow(
        partial(_probe_shards, totals=totals),
        "block long, shard long, estimates binary, exact binary",
    )
    sorted_responses = sort_array(
        collect_list(struct("shard", "estimates", "exact"))
    ).alias("answers")
    joined = blocks.join(responses.groupBy("block").agg(sorted_responses), "block")
    return joined.mapInArrow(
        partial(_score_blocks, totals=totals),
        f"doc_id {id_type}, scores struct<{_SCORES_SCHEMA}>",
    )


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for texts in iter_chunks(batch["text"]):
            columns = {
                "ids": batch["doc_id"][offset : offset + len(texts)],
                "texts": texts.cast(pa.string()),
            }
            yield pa.record_batch(
                {
                    name: list_column([0, len(texts)], values)
                    for name, values in columns.items()
                }
            )
            offset += len(texts)


def _build_shard_requests(
    batches: Iterable[pa.RecordBatch], totals: CorpusTotals
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, texts in zip(batch["block"], batch["texts"]):
            _, keys = _ngram_keys(fill_null_texts(texts.values), totals.settings.order)
            keys = np.sort(keys, axis=None)
            requests = _pack_by_shard(keys[run_starts(keys)], totals.shards)
            yield pa.record_batch(
                {**requests, "block": pa.repeat(block, len(requests["shard"]))}
            )


def _probe_shards(
    batches: Iterable[pa.RecordBatch], totals: CorpusTotals
) -> Iterator[pa.RecordBatch]:
    """Probe each shard once per batch for all its requests, since in a large model each request has only a few keys."""
    loaded = None
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, end in pairwise([*run_starts(shard_ids), len(shard_ids)]):
            rows = batch[start:end]
            if loaded is None or loaded.first != shard_ids[start]:
                bits, words, counts = (
                    _unpack(rows[name].drop_null(), np.uint64)
                    for name in _SHARD_COLUMNS
                )
                loaded = _ShardRange(
                    totals,
                    shard_ids[start],
                    RaggedArray(bits, lengths_to_offsets([len(bits)])),
                    words,
                    counts,
                )
            block, shard, keys = (
                rows.select(["block", "shard", "keys"]).drop_null().columns
            )
            offsets = lengths_to_offsets(pc.binary_length(keys).to_numpy() // 8)
            estimates, exact_counts = (
                _pack(values, offsets)
                for values in loaded.look_up(_unpack(keys, np.uint64))
            )
            yield pa.record_batch(
                {
                    "block": block,
                    "shard": shard,
                    "estimates": estimates,
                    "exact": exact_counts,
                }
            )


def _score_blocks(
    batches: Iterable[pa.RecordBatch], totals: CorpusTotals
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, texts, responses in zip(
            batch["ids"], batch["texts"], batch["answers"]
        ):
            _, estimates, exact_counts = responses.values.flatten()
            counts = _unpack(estimates, np.float64), _unpack(exact_counts, np.int64)
            scores = _score_chunk(
                fill_null_texts(texts.values), totals, lambda _, counts=counts: counts
            )
            yield pa.record_batch({"doc_id": ids.values, "scores": scores})
