"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017) that is built and merged in bulk."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from duebook.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    ragged_ranges,
    run_starts,
    sum_by_key,
)

FINGERPRINT_BITS = 32
MAX_LOAD = 0.95
_HEADER = struct.Struct("<BI")


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of 32-bit fingerprints.

    A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored. Remainders with
    the same quotient form a sorted run that starts at the home slot or directly after the previous run. A count above
    one is stored after its remainder, one counter slot per digit, so even a count of a billion needs only a few slots.
    """

    quotient_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_ends: np.ndarray
    is_counter: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        """Build the smallest filter that holds the given sorted, distinct fingerprints and their counts."""
        quotient_bits = max(1, len(fingerprints).bit_length())
        while True:
            remainder_bits = FINGERPRINT_BITS - quotient_bits
            widths = 1 + -(-np.frexp(counts - 1)[1] // remainder_bits)
            if widths.sum() <= MAX_LOAD * 2**quotient_bits:
                break
            quotient_bits += 1

        quotients = fingerprints >> remainder_bits
        mask = (1 << remainder_bits) - 1
        packed_offsets = lengths_to_offsets(widths)[:-1]
        starts = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)
        slot_indices = ragged_ranges(starts, widths)
        entry_idx = slot_indices.owners()
        digit_idx = slot_indices.positions()

        num_slots = max(1 << quotient_bits, slot_indices.values.max(initial=0) + 1)
        slots, (occupied, run_ends, is_counter) = np.zeros(
            num_slots, np.uint32
        ), np.zeros((3, num_slots), bool)
        digits = (counts[entry_idx] - 1) >> (
            remainder_bits * np.maximum(digit_idx - 1, 0)
        )
        slots[slot_indices.values] = (
            np.where(digit_idx == 0, fingerprints[entry_idx], digits) & mask
        )
        is_counter[slot_indices.values] = digit_idx > 0
        occupied[quotients] = True
        run_ends[(starts + widths - 1)[run_starts(quotients) - 1]] = True
        return cls(quotient_bits, slots, occupied, run_ends, is_counter)

    @classmethod
    def merge(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """Losslessly merge one or more filters of any size, summing their counts."""
        fingerprints, counts = zip(
            *(quotient_filter.entries() for quotient_filter in filters)
        )
        return cls.of(*sum_by_key(np.concatenate(fingerprints), np.concatenate(counts)))

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted fingerprints and their counts. The n-th run belongs to the n-th occupied quotient."""
        remainder_bits = FINGERPRINT_BITS - self.quotient_bits
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.concatenate(([0], ends))[:-1])
        runs = ragged_ranges(starts, ends - starts)
        slot_values = self.slots[runs.values].astype(np.int64)
        entry_starts = np.flatnonzero(~self.is_counter[runs.values])
        entries = RaggedArray(slot_values, np.append(entry_starts, len(slot_values)))
        digit_idx = entries.positions()
        shifted_digits = entries.with_values(
            np.where(
                digit_idx > 0,
                slot_values << (remainder_bits * np.maximum(digit_idx - 1, 0)),
                0,
            )
        )
        return quotients[runs.owners()[entry_starts]] << remainder_bits | slot_values[
            entry_starts
        ], 1 + shifted_digits.sums(np.int64)

    def to_bytes(self) -> bytes:
        """Serialize the filter as a header followed by three metadata bits and one remainder per slot."""
        slot_bits = np.unpackbits(self.slots.astype(">u4").view(np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        table = np.column_stack(
            (
                self.occupied,
                self.run_ends,
                self.is_counter,
                slot_bits[:, self.quotient_bits :],
            )
        )
        return (
            _HEADER.pack(self.quotient_bits, len(self.slots))
            + np.packbits(table).tobytes()
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> QuotientFilter:
        quotient_bits, num_slots = _HEADER.unpack_from(content)
        bits_per_slot = 3 + FINGERPRINT_BITS - quotient_bits
        table = np.unpackbits(
            np.frombuffer(content, np.uint8, offset=_HEADER.size),
            count=num_slots * bits_per_slot,
        )
        table = table.reshape(num_slots, bits_per_slot)
        slot_bits = np.zeros((num_slots, FINGERPRINT_BITS), np.uint8)
        slot_bits[:, quotient_bits:] = table[:, 3:]
        return cls(
            quotient_bits,
            np.packbits(slot_bits).view(">u4").astype(np.uint32),
            *table[:, :3].T.astype(bool),
        )
