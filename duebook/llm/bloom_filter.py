"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts from repeated membership probes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from duebook.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64


@dataclass(frozen=True)
class LogFrequencyCode:
    """Log-quantised count encoding. A key whose count is at level ``q`` is inserted as ``q`` events, one per level.

    Levels grow by a factor of ``base``, so the many rare keys need one event and the most frequent a few dozen. Each
    event sets ``probes`` bits in one 64-bit word, so a membership test is one memory access. Counts are underestimated
    by at most the width of their level; with the defaults, about 2% are overestimated by one level.
    """

    base: float = 2.0
    bits_per_event: int = 10
    probes: int = 5

    def __post_init__(self):
        if self.base <= 1 or not 1 <= self.probes <= 5 or self.bits_per_event < 1:
            raise ValueError(
                "base must exceed 1, probes be from 1 to 5, and an event have a bit"
            )

    @cached_property
    def floors(self) -> np.ndarray:
        """The minimum count at each quantisation level."""
        exponents = np.arange(np.ceil(62 / np.log2(self.base)))
        return np.unique(np.ceil(self.base**exponents)).astype(np.int64)

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter sized for the given distinct keys and return it as an array of 64-bit words."""
        levels = np.searchsorted(self.floors, counts, side="right")
        words = np.zeros(1 + int(levels.sum()) * self.bits_per_event // 64, np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(words, *self._event(keys, level, len(words)))
        return words

    def counts(
        self, filters: RaggedArray, filter_idx: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Estimate each key's count as the geometric midpoint of its last level in its filter before the first miss."""
        levels = np.zeros(len(keys), np.int64)
        starts = filters.offsets[filter_idx]
        sizes = filters.lengths[filter_idx]
        active = np.flatnonzero(sizes)
        for level in range(1, len(self.floors)):
            word_idx, bitmask = self._event(keys[active], level, sizes[active])
            active = active[
                filters.values[starts[active] + word_idx] & bitmask == bitmask
            ]
            if not len(active):
                break
            levels[active] = level
        return np.concatenate(
            ([0.0], np.sqrt(self.floors[:-1] * (self.floors[1:] - 1.0)))
        )[levels]

    def _event(
        self, keys: np.ndarray, level: int, n_words: int | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash each (key, level) event to a word index (from the high 32 bits) and a bitmask (from the low 32 bits)."""
        hashes = mix64(keys + np.uint64(level * int(GOLDEN_RATIO_64) % 2**64))
        bitmask = np.zeros(len(keys), np.uint64)
        for probe in range(self.probes):
            bitmask |= np.uint64(1) << (hashes >> np.uint64(6 * probe) & np.uint64(63))
        return (hashes >> np.uint64(32)).astype(np.int64) * n_words >> 32, bitmask
