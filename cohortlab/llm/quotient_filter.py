"""A counting quotient filter (Pandey et al., 2017): a compact multiset of fingerprints with lossless merging."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from cohortlab.llm.hashing import run_starts

FINGERPRINT_BITS = 36
_SLOT_BITS = 32
_MAX_LOAD = 0.95

# Slot types: empty, a remainder, the last remainder of a run, or a digit of the preceding remainder's count.
_EMPTY, _REMAINDER, _RUN_END, _DIGIT = range(4)


@dataclass(frozen=True)
class QuotientFilter:
    """Stores each fingerprint's low bits (remainder), using its high bits (quotient) as the home slot index.

    Remainders with the same quotient form a sorted run that starts at the first free slot at or after their home
    slot. ``occupied`` marks the quotients that have a run, so the n-th run belongs to the n-th marked quotient.
    Counts greater than one are stored after their remainder as variable-length counters.
    """

    occupied: np.ndarray
    kinds: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> Self:
        """Build the smallest filter that holds the fingerprints, weighting each occurrence by ``counts`` if given."""
        order = np.argsort(fingerprints, kind="stable")
        starts = run_starts(fingerprints[order])
        counts = np.add.reduceat(
            np.ones_like(order) if counts is None else counts[order], starts
        )
        n_digits = (counts > 1).astype(int) + (counts >> _SLOT_BITS > 0)
        n_used = len(counts) + n_digits.sum()
        quotient_bits = max(
            int(n_used / _MAX_LOAD).bit_length(), FINGERPRINT_BITS - _SLOT_BITS
        )
        quotients, remainders = np.divmod(
            fingerprints[order[starts]], 2 ** (FINGERPRINT_BITS - quotient_bits)
        )

        packed_offsets = np.cumsum(1 + n_digits) - (1 + n_digits)
        slot_idx = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)
        n_slots = (slot_idx + 1 + n_digits).max(initial=2**quotient_bits)
        result = cls(
            np.zeros(2**quotient_bits, bool),
            np.full(n_slots, _EMPTY, np.uint8),
            np.zeros(n_slots, "<u4"),
        )
        result.occupied[quotients] = True
        result.kinds[slot_idx] = np.where(
            np.diff(quotients, append=-1) != 0, _RUN_END, _REMAINDER
        )
        result.slots[slot_idx] = remainders
        for digit in range(n_digits.max(initial=0)):
            digit_idx = slot_idx[n_digits > digit] + 1 + digit
            result.kinds[digit_idx] = _DIGIT
            result.slots[digit_idx] = (
                counts[n_digits > digit] >> _SLOT_BITS * digit
            ) % 2**_SLOT_BITS
        return result

    @classmethod
    def merged(cls, filters: Iterable[Self]) -> Self:
        """Merge filters of any size, summing counts. Entries are presorted, so the stable sort only merges runs."""
        fingerprints, counts = zip(*(qf.entries() for qf in filters), strict=True)
        return cls.of(np.concatenate(fingerprints), np.concatenate(counts))

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order and their counts."""
        slot_idx = np.flatnonzero((self.kinds == _REMAINDER) | (self.kinds == _RUN_END))
        is_run_end = self.kinds[slot_idx] == _RUN_END
        quotients = np.flatnonzero(self.occupied)[np.cumsum(is_run_end) - is_run_end]
        digit_idx = np.flatnonzero(self.kinds == _DIGIT)
        entry_idx = np.searchsorted(slot_idx, digit_idx) - 1
        counts = np.zeros(len(slot_idx), np.int64)
        np.add.at(
            counts,
            entry_idx,
            self.slots[digit_idx].astype(np.int64)
            << _SLOT_BITS * (digit_idx - slot_idx[entry_idx] - 1),
        )
        return quotients * (2**FINGERPRINT_BITS // len(self.occupied)) + self.slots[
            slot_idx
        ], np.maximum(counts, 1)

    def to_bytes(self) -> bytes:
        """Serialize as the quotient and slot counts, the slots, and three metadata bits per slot."""
        sizes = np.array([len(self.occupied), len(self.slots)], "<u4")
        flags = np.packbits(
            np.concatenate([self.occupied, self.kinds & 1, self.kinds >> 1])
        )
        return sizes.tobytes() + self.slots.tobytes() + flags.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a filter written by :meth:`to_bytes`."""
        n_quotients, n_slots = np.frombuffer(data, "<u4", 2).tolist()
        flags = np.unpackbits(np.frombuffer(data, np.uint8, offset=8 + 4 * n_slots))
        low, high = flags[n_quotients : n_quotients + 2 * n_slots].reshape(2, n_slots)
        return cls(
            flags[:n_quotients].astype(bool),
            low | high << 1,
            np.frombuffer(data, "<u4", n_slots, 8),
        )
