"""Shingle sets, prefix filtering under several global token orderings, and a small task-local exact similarity join."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa

from duebook.llm.arrays import RaggedArray
from duebook.llm.texts import lowercase_words, ngrams

# Global token orderings: input order (rarest first), ascending hash and descending hash.
# Tokens unique to one set come first in every ordering. They can never match, so only their count is kept.
TOKEN_ORDERINGS = (list, sorted, partial(sorted, reverse=True))


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match criterion for documents: a Jaccard similarity of at least ``percent`` on ``words``-word shingle sets.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``words`` words is one shingle.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )

    def sets(self, texts: pa.LargeStringArray) -> RaggedArray:
        """Return the distinct shingle hashes of each text in ascending order."""
        tokens = lowercase_words(texts)
        is_shingle_end = tokens.positions() >= self.words - 1
        is_shingle_end[tokens.lasts] = True
        shingles = tokens.with_values(
            ngrams(tokens, self.words)[-1].view(np.int64)
        ).where(is_shingle_end)
        for row in shingles:
            row.sort()
        is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
        is_first_occurrence[shingles.firsts] = True
        return shingles.where(is_first_occurrence)

    def least_overlap(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum overlap with any matching set, which is also that set's minimum size."""
        return -(-sizes * self.percent // 100)

    def screen(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the extended prefix length and the maximum number of its tokens that may be in no other such prefix.

        For matching sets, prefixes extended by ``k - 1`` tokens share at least ``k`` tokens (Wang, Li and Feng, 2012).
        Scaling ``k`` with the set size prunes documents that share only a line or two.
        """
        overlap = self.least_overlap(sizes)
        k = -(-overlap // 16)
        min_other_k = -(-self.least_overlap(overlap) // 16)
        return sizes - overlap + k, sizes - overlap + k - min_other_k

    def verify(self, left: ShingleSet, right: ShingleSet) -> float | None:
        """Return the Jaccard similarity of two sets, or ``None`` if it is below the threshold."""
        total_size = left.size + right.size
        min_overlap = -(-total_size * self.percent // (100 + self.percent))
        if min(len(left.tokens), len(right.tokens)) < min_overlap:
            return None
        overlap = len(left.members & right.members)
        return overlap / (total_size - overlap) if overlap >= min_overlap else None


@dataclass
class ShingleSet:
    """A set of ``size`` shingles. ``tokens`` lists those that also occur in another set, rarest first.

    Sets in the same ``group`` are known to be connected, and sets in the same ``tile`` are compared elsewhere.
    """

    group: Hashable
    tile: int | None
    size: int
    tokens: list[int]

    @cached_property
    def members(self) -> frozenset[int]:
        return frozenset(self.tokens)


def all_links(
    sets: Sequence[ShingleSet], similarity: JaccardSimilarity
) -> Iterator[tuple[Hashable, Hashable, float]]:
    """Yield the two sorted group ids and the Jaccard similarity of every matching pair."""
    for left, candidates in zip(sets, candidate_bitmasks(sets, similarity)):
        for idx, right in enumerate(sets):
            if candidates >> idx & 1 and (jaccard := similarity.verify(left, right)):
                yield *sorted((left.group, right.group)), jaccard


def spanning_links(
    sets: Sequence[ShingleSet], similarity: JaccardSimilarity
) -> set[tuple[Hashable, Hashable]]:
    """Return edges from the smallest group id in each connected component to its other groups.

    Pairs that are already in the same component are not verified.
    """
    roots, component_masks = [shingle_set.group for shingle_set in sets], defaultdict(
        int
    )
    for idx, candidates in enumerate(candidate_bitmasks(sets, similarity)):
        component_masks[roots[idx]] |= 1 << idx
        while candidates := candidates & ~component_masks[roots[idx]]:
            other_idx = candidates.bit_length() - 1
            candidates ^= 1 << other_idx
            if similarity.verify(sets[idx], sets[other_idx]):
                new_root, old_root = sorted((roots[idx], roots[other_idx]))
                component_masks[new_root] |= component_masks.pop(old_root)
                roots = [new_root if root == old_root else root for root in roots]
    return {
        (root, shingle_set.group)
        for root, shingle_set in zip(roots, sets)
        if root != shingle_set.group
    }


def candidate_bitmasks(
    sets: Sequence[ShingleSet], similarity: JaccardSimilarity
) -> Iterator[int]:
    """Yield, for each set, a bitmask of the earlier sets that share a prefix token with it under every ordering.

    Sets in the same group or tile are excluded.
    """
    inverted_indexes = [defaultdict(int) for _ in TOKEN_ORDERINGS]
    group_masks = defaultdict(int)
    tile_masks = defaultdict(int)
    for idx, shingle_set in enumerate(sets):
        bit = 1 << idx
        prefix_length = (
            len(shingle_set.tokens) - similarity.least_overlap(shingle_set.size) + 1
        )
        candidates = ~(group_masks[shingle_set.group] | tile_masks[shingle_set.tile])
        for ordering, inverted_index in zip(TOKEN_ORDERINGS, inverted_indexes):
            overlap_mask = 0
            for token in ordering(shingle_set.tokens)[:prefix_length]:
                overlap_mask |= inverted_index[token]
                inverted_index[token] |= bit
            candidates &= overlap_mask
        group_masks[shingle_set.group] |= bit
        if shingle_set.tile is not None:
            tile_masks[shingle_set.tile] |= bit
        yield candidates
