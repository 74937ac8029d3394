"""Vectorized tokenization of text batches into bytes, words and n-grams. Words and n-grams are 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    ragged_ranges,
    run_starts,
)

# Texts are processed in chunks of about this size to bound task memory regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20
# Sentinel token that marks the start and end of a text.
BOUNDARY_HASH = np.uint64(0x243F6A8885A308D3)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_TERM_BYTES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


def fill_null_texts(texts: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """Combine the texts into a single array, replacing nulls with empty strings."""
    combined = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    # Copy slices first: casting a slice leaves offsets that Arrow's ASCII kernels misread.
    return (
        (pa.concat_arrays([combined]) if combined.offset else combined)
        .cast(pa.large_string())
        .fill_null("")
    )


def iter_chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.LargeStringArray]:
    """Yield one or more consecutive, null-filled slices of about ``chunk_bytes`` bytes, never splitting a text."""
    texts = fill_null_texts(texts)
    split_points = run_starts(utf8_bytes(texts).offsets[:-1] // chunk_bytes)[1:]
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        yield texts[start:end]


def utf8_bytes(texts: pa.LargeStringArray) -> RaggedArray:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return RaggedArray(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def words(texts: pa.LargeStringArray) -> RaggedArray:
    """Split each text on ASCII whitespace and hash the tokens without normalizing them."""
    encoded = utf8_bytes(texts)
    return _hash_runs(
        encoded,
        (encoded.values != 0x20) & ((encoded.values < 0x09) | (encoded.values > 0x0D)),
    )


def lowercase_words(texts: pa.LargeStringArray) -> RaggedArray:
    """Lowercase ASCII letters only, then tokenize with ``words``."""
    return words(pc.ascii_lower(texts))


def tokenize_terms(texts: pa.LargeStringArray) -> RaggedArray:
    """Return hashed search terms: alphanumeric runs in any script, ignoring case and punctuation."""
    return _hash_runs(*_casefold_bytes(texts))


def dictionary_encode_terms(
    texts: pa.LargeStringArray,
) -> tuple[pa.StringArray, RaggedArray]:
    """Tokenize like ``tokenize_terms`` and return the distinct term strings and each text's indices into them."""
    encoded, token_mask = _casefold_bytes(texts)
    starts, lengths = _find_runs(encoded, token_mask)
    buffers = map(
        pa.py_buffer,
        (lengths_to_offsets(lengths).astype(np.int32), encoded.values[token_mask]),
    )
    terms = pa.StringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    return terms.dictionary, RaggedArray(
        terms.indices.to_numpy(), np.searchsorted(starts, encoded.offsets)
    )


def ngrams(tokens: RaggedArray, max_n: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each token, for n from 1 to ``max_n``. N-grams are truncated at the row's start."""
    hashes = [tokens.values]
    while len(hashes) < max_n:
        hashes.append(
            mix64(
                lag_values(tokens.with_values(hashes[-1]), BOUNDARY_HASH)
                * GOLDEN_RATIO_64
                + tokens.values
            )
        )
    return hashes


def lag_values(rows: RaggedArray, fill_value: float | np.generic) -> np.ndarray:
    """Lag the values by one position within each row, using ``fill_value`` for the first position."""
    lagged = np.roll(rows.values, 1)
    lagged[rows.firsts] = fill_value
    return lagged


def _casefold_bytes(texts: pa.LargeStringArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the case-folded UTF-8 bytes and a mask of the bytes that belong to a letter or digit."""
    folded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    encoded = utf8_bytes(
        pc.replace_substring_regex(folded, _NON_ASCII_PUNCTUATION, " ")
    )
    return encoded, np.frombuffer(encoded.values.tobytes().translate(_TERM_BYTES), bool)


def _find_runs(
    encoded: RaggedArray, token_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of bytes selected by ``token_mask``. Runs never span two texts."""
    is_start = token_mask.copy()
    is_end = token_mask.copy()
    is_start[1:] &= ~token_mask[:-1]
    is_end[:-1] &= ~token_mask[1:]
    is_start[encoded.firsts], is_end[encoded.lasts] = (
        token_mask[encoded.firsts],
        token_mask[encoded.lasts],
    )
    starts = np.flatnonzero(is_start)
    return starts, np.flatnonzero(is_end) + 1 - starts


def _hash_runs(encoded: RaggedArray, token_mask: np.ndarray) -> RaggedArray:
    """Hash each run of bytes selected by ``token_mask`` in 8-byte blocks."""
    starts, lengths = _find_runs(encoded, token_mask)
    padded = np.concatenate((encoded.values, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(encoded.values), "<u8", padded, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_runs = np.flatnonzero(lengths > 8)
    blocks = ragged_ranges(
        np.ones(len(long_runs), np.int64), (lengths[long_runs] - 1) // 8
    )
    run_ids = long_runs[blocks.owners()]
    offsets = blocks.values * 8
    tail = (
        uint64_view[starts[run_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[run_ids] - offsets, 8)]
    )
    hashes[long_runs] += blocks.with_values(
        mix64(tail + blocks.values.astype(np.uint64) * GOLDEN_RATIO_64)
    ).sums(np.uint64)
    return RaggedArray(
        mix64(hashes + lengths.astype(np.uint64)),
        np.searchsorted(starts, encoded.offsets),
    )
