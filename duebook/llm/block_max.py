"""A block-max inverted index (Ding and Suel, 2011) for exact, batched search.

Entries have integer ids, and each posting list is partitioned into blocks by id range. The maximum weight in a block
is an upper bound on the term's contribution to any entry in it, so most blocks are pruned without being read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from duebook.llm.arrays import find_sorted, ragged_ranges, run_starts

# Maximum number of cells in the upper-bound matrix of one query batch.
_CELLS = 1 << 19
# Maximum number of (query, block) pairs with open cursors at a time.
_VISITS = 4096
# Number of longest posting lists whose block maxima are also stored as a dense matrix.
_LONG_LISTS = 256
# Scores are rounded to this many decimal places so that ties do not depend on summation order.
_DECIMAL_PLACES = 9
_EPSILON = 10.0**-_DECIMAL_PLACES
# A cumulative sum over a whole batch accumulates floating-point error, so the pivot threshold is relaxed slightly.
_TOLERANCE_FACTOR = 0.9999


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, rows: np.ndarray, columns: np.ndarray) -> SparseMatrix:
        """Build a matrix of occurrence counts from (row, column) pairs."""
        keys, counts = np.unique(rows << 32 | columns, return_counts=True)
        return cls(keys >> 32, keys & 0xFFFFFFFF, counts)

    @classmethod
    def stacked(cls, matrices: list[SparseMatrix]) -> SparseMatrix:
        empty = cls(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return cls(*(np.concatenate(arrays) for arrays in zip(empty, *matrices)))

    def pick(self, indexer: np.ndarray | slice) -> SparseMatrix:
        return SparseMatrix(
            self.rows[indexer], self.columns[indexer], self.values[indexer]
        )

    def offsets(self, n_rows: int) -> np.ndarray:
        return np.searchsorted(self.rows, np.arange(n_rows + 1))

    def take_rows(self, rows: np.ndarray) -> SparseMatrix:
        """Gather the given rows into a new matrix. Row indices may repeat."""
        starts = np.searchsorted(self.rows, rows)
        indices = ragged_ranges(
            starts, np.searchsorted(self.rows, rows, side="right") - starts
        )
        return SparseMatrix(
            indices.owners(), self.columns[indices.values], self.values[indices.values]
        )


class BlockMaxIndex:
    """An index scored by dot products of non-negative term weights. Queries and entries are ``SparseMatrix`` rows."""

    def __init__(
        self, entries: SparseMatrix, n_entries: int, n_terms: int, block_size: int
    ):
        self.n_entries = n_entries
        self.block_size = block_size
        self.n_blocks = max(1, -(-n_entries // block_size))
        self.entry, term, self.weight = entries.pick(
            np.lexsort((entries.rows, entries.columns))
        )
        self.posting_keys = term << 32 | self.entry

        keys = term * self.n_blocks + self.entry // block_size
        starts = run_starts(keys)
        self.block_keys = keys[starts]
        self.block_offsets = np.append(starts, len(keys))
        self.maxima = SparseMatrix(
            term[starts],
            self.entry[starts] // block_size,
            np.maximum.reduceat(self.weight, starts),
        )

        lengths = np.bincount(term, minlength=n_terms)
        longest = np.argsort(-lengths, kind="stable")[
            : min(_LONG_LISTS, np.count_nonzero(lengths > 1))
        ]
        self.long_rank = np.full(n_terms, -1)
        self.long_rank[longest] = np.arange(len(longest))
        self.long_maxima = _to_dense(
            self.maxima.take_rows(longest), len(longest), self.n_blocks
        )

    def at_least(self, queries: SparseMatrix, threshold: float) -> SparseMatrix:
        """Return all (query, entry) scores at or above a positive threshold, using block-max WAND.

        Upper bounds are checked for all blocks at once (Dimopoulos, Nepomnyachiy and Suel, 2013), and cursors are
        opened only in the blocks that are not pruned.
        """
        results = []
        for start, n_rows, batch in self._groups(queries):
            candidates = np.stack(
                np.nonzero(self._bounds(batch, n_rows) + _EPSILON >= threshold)
            )
            for rows, blocks in np.array_split(
                candidates, 1 + candidates.shape[1] // _VISITS, axis=1
            ):
                hits = self._wand(self._open(batch, rows, blocks), len(rows), threshold)
                results.append(
                    SparseMatrix(rows[hits.rows] + start, hits.columns, hits.values)
                )
        return SparseMatrix.stacked(results)

    def nearest(self, queries: SparseMatrix, k: int) -> SparseMatrix:
        """Return each query's top ``k`` entries with a positive score, ordered by descending score, then ascending id.

        Blocks are scanned by descending upper bound, terminating early once a bound falls below the k-th best score.
        """
        results = []
        for start, n_rows, batch in self._groups(queries):
            bounds = self._bounds(batch, n_rows)
            scores = np.zeros((n_rows, k))
            entries = np.zeros((n_rows, k), np.int64)
            active = np.arange(n_rows)
            for blocks in np.argsort(-bounds, axis=1).T:
                bound = bounds[active, blocks[active]]
                active = active[(bound > 0) & (bound + _EPSILON >= scores[active, -1])]
                if not len(active):
                    break
                block_entries = self._entries_of(blocks[active])
                block_scores = np.round(
                    self._score_blocks(batch, active, blocks[active]), _DECIMAL_PLACES
                )
                candidates = np.hstack((entries[active], block_entries)), np.hstack(
                    (scores[active], block_scores)
                )
                top_k = np.lexsort((candidates[0], -candidates[1]))[:, :k]
                entries[active], scores[active] = (
                    np.take_along_axis(array, top_k, 1) for array in candidates
                )
            rows = np.repeat(np.arange(n_rows) + start, k)
            results.append(
                SparseMatrix(rows, entries.ravel(), scores.ravel()).pick(
                    scores.ravel() > 0
                )
            )
        return SparseMatrix.stacked(results)

    def _groups(self, queries: SparseMatrix) -> Iterator[tuple[int, int, SparseMatrix]]:
        """Yield ``(start row, row count, queries)`` for each query batch, with rows reindexed from 0."""
        n_queries = queries.rows.max(initial=-1) + 1
        batch_size = max(1, _CELLS // max(self.n_blocks, len(self.long_maxima)))
        for start in range(0, n_queries, batch_size):
            rows, columns, values = queries.pick(
                slice(*np.searchsorted(queries.rows, (start, start + batch_size)))
            )
            yield start, min(batch_size, n_queries - start), SparseMatrix(
                rows - start, columns, values
            )

    def _entries_of(self, blocks: np.ndarray) -> np.ndarray:
        return blocks[:, None] * self.block_size + np.arange(self.block_size)

    def _bounds(self, queries: SparseMatrix, n_rows: int) -> np.ndarray:
        """Compute the score upper bound for each (query, block) pair as the query-weighted sum of block maxima."""
        rank = self.long_rank[queries.columns]
        frequent = SparseMatrix(queries.rows, rank, queries.values).pick(rank >= 0)
        rare = queries.pick(rank < 0)
        maxima = self.maxima.take_rows(rare.columns)
        products = SparseMatrix(
            rare.rows[maxima.rows],
            maxima.columns,
            maxima.values * rare.values[maxima.rows],
        )
        return _to_dense(
            frequent, n_rows, len(self.long_maxima)
        ) @ self.long_maxima + _to_dense(products, n_rows, self.n_blocks)

    def _open(
        self, queries: SparseMatrix, rows: np.ndarray, blocks: np.ndarray
    ) -> SparseMatrix:
        """Look up the posting blocks and query weights of the matching terms for each (query, block) pair."""
        query_terms = queries.take_rows(rows)
        block_idx = find_sorted(
            self.block_keys,
            query_terms.columns * self.n_blocks + blocks[query_terms.rows],
        )
        return SparseMatrix(query_terms.rows, block_idx, query_terms.values).pick(
            block_idx >= 0
        )

    def _wand(
        self, posting_blocks: SparseMatrix, n_pairs: int, threshold: float
    ) -> SparseMatrix:
        """Run WAND on all (query, block) pairs in lockstep. Return scores that meet the threshold, by pair and entry.

        Each pair has one cursor per term, sorted by entry id. The *pivot* is the first cursor at which the cumulative
        block maxima reach the threshold. No earlier entry can qualify, so cursors skip to the pivot and score only it.
        """
        (pair, block_idx, weight), results = posting_blocks, []
        cursor = self.block_offsets[block_idx]
        while len(pair):
            order = np.argsort(pair << 32 | self.entry[cursor], kind="stable")
            block_idx, weight, cursor = block_idx[order], weight[order], cursor[order]
            bounds = weight * self.maxima.values[block_idx]
            cumulative_bounds = np.cumsum(bounds)
            cumulative_bounds -= (cumulative_bounds - bounds)[
                np.searchsorted(pair, pair)
            ]
            candidates = np.flatnonzero(
                cumulative_bounds >= threshold * _TOLERANCE_FACTOR
            )
            pivot_idx = candidates[run_starts(pair[candidates])]
            pivots = np.full(n_pairs, -1)
            pivots[pair[pivot_idx]] = self.entry[cursor[pivot_idx]]

            pair, block_idx, weight, cursor = (
                array[pivots[pair] >= 0] for array in (pair, block_idx, weight, cursor)
            )
            key = self.maxima.rows[block_idx] << 32 | pivots[pair]
            cursor = np.searchsorted(self.posting_keys, key, side="right")
            scores = np.bincount(
                pair,
                weight
                * self.weight[cursor - 1]
                * (self.posting_keys[cursor - 1] == key),
                n_pairs,
            )
            scored = SparseMatrix(
                np.arange(n_pairs), pivots, np.round(scores, _DECIMAL_PLACES)
            )
            results.append(scored.pick(scored.values >= threshold))
            in_block = cursor < self.block_offsets[block_idx + 1]
            pair, block_idx, weight, cursor = (
                array[in_block] for array in (pair, block_idx, weight, cursor)
            )
        hits = SparseMatrix.stacked(results)
        return hits.pick(np.argsort(hits.rows, kind="stable"))

    def _score_blocks(
        self, queries: SparseMatrix, rows: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Score every entry in the block for each (query, block) pair."""
        posting_blocks = self._open(queries, rows, blocks)
        starts = self.block_offsets[posting_blocks.columns]
        postings = ragged_ranges(
            starts, self.block_offsets[posting_blocks.columns + 1] - starts
        )
        pair, _, weights = posting_blocks.pick(postings.owners())
        products = SparseMatrix(
            pair,
            self.entry[postings.values] % self.block_size,
            weights * self.weight[postings.values],
        )
        return _to_dense(products, len(rows), self.block_size)


def _to_dense(matrix: SparseMatrix, n_rows: int, n_cols: int) -> np.ndarray:
    """Convert to a dense matrix, summing values at duplicate coordinates."""
    return np.bincount(
        matrix.rows * n_cols + matrix.columns, matrix.values, n_rows * n_cols
    ).reshape(n_rows, n_cols)
