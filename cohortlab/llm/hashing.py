"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

SPACE, END_OF_TEXT = ord(" "), ord("\n")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking each value that differs from the previous one."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(is_run_start(sorted_values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On hashes, sorting is many times faster than ``np.unique``."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[run_starts(sorted_values)]


def sort_with_indices(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order along with their original indices. The sort is stable.

    Sorting values is several times faster than ``np.argsort``, so each index is packed into the low bits of its hash.
    A second sort corrects the order of hashes that differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes - hashes.min(initial=2**64 - 1)
    packed <<= 64 - int(packed.max(initial=1)).bit_length()
    packed &= ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    indices = packed.view(np.int64)
    sorted_hashes = hashes.take(indices)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        corrected_order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes.take(corrected_order), indices.take(corrected_order)
    return sorted_hashes, indices


def alphanumeric(character: str) -> str:
    """Lowercase letters, marks and digits and map anything else to a space, for use with :func:`fold`."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "


def fold(texts: Sequence[str], normalize: Callable[[str], str]) -> np.ndarray:
    """Return the normalized code points of all texts as one array, with ``END_OF_TEXT`` after each text.

    ``normalize`` must return exactly one character, map word separators to a space, and never return a line feed.
    """
    code_points = np.frombuffer(
        " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    counts = np.bincount(code_points)
    unique_code_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), np.uint32)
    lookup_table[unique_code_points] = [
        ord(normalize(chr(code_point))) for code_point in unique_code_points
    ]
    folded = lookup_table.take(code_points)
    folded[np.cumsum([len(text) + 1 for text in texts], dtype=np.intp) - 1] = (
        END_OF_TEXT
    )
    return folded


def encode_utf8_lines(folded: np.ndarray) -> bytes:
    """Encode the result of :func:`fold` as UTF-8, one line per text."""
    return str(folded.data, "utf-32-le").encode()


@dataclass(frozen=True)
class Words:
    """Words of normalized texts, stored as UTF-8 byte spans. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, folded: np.ndarray) -> Self:
        """Split the result of :func:`fold` on spaces."""
        return cls.of_lines(encode_utf8_lines(folded))

    @classmethod
    def of_lines(cls, lines: bytes) -> Self:
        """Split the result of :func:`encode_utf8_lines` on spaces."""
        data = np.frombuffer(lines + b" " * 8, np.uint8)
        is_text_end = data == END_OF_TEXT
        boundaries = np.flatnonzero(
            np.diff(is_text_end | (data == SPACE), prepend=True)
        )
        starts = boundaries[::2].copy()
        offsets = np.concatenate(
            [[0], np.searchsorted(starts, np.flatnonzero(is_text_end))]
        )
        return cls(data, starts, boundaries[1::2] - starts, offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Hash each word by mixing its eight-byte blocks and summing the results."""
        n_blocks = (self.lengths + 7) >> 3
        block_offsets = np.cumsum(n_blocks) - n_blocks
        byte_offsets = np.repeat(
            self.starts - 8 * block_offsets, n_blocks
        ) + 8 * np.arange(n_blocks.sum())
        remaining_bytes = np.repeat(self.starts + self.lengths, n_blocks) - byte_offsets
        blocks = self._blocks_at(byte_offsets) & _LOW_BYTES.take(
            np.minimum(remaining_bytes, 8)
        )
        return np.add.reduceat(
            mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN), block_offsets
        )

    def stem_hashes(self, sizes: Sequence[int]) -> list[np.ndarray]:
        """Hash each word's prefix at each size, up to 8 bytes. A prefix has the same hash as an identical word."""
        prefixes = self._blocks_at(self.starts)
        lengths = [np.minimum(self.lengths, size) for size in sizes]
        return [
            mix64(
                (prefixes & _LOW_BYTES.take(length)) + length.view(np.uint64) * GOLDEN
            )
            for length in lengths
        ]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and per-text offsets. A shorter text is one shingle."""
        word_hashes = self.hashes()
        counts = np.diff(self.offsets)
        remaining_words = np.repeat(self.offsets[1:], counts) - np.arange(
            len(word_hashes)
        )
        hashes = word_hashes
        for step in range(1, width):
            hashes = np.where(
                remaining_words > step,
                hashes * GOLDEN + np.roll(word_hashes, -step),
                hashes,
            )
        is_shingle = remaining_words >= width
        is_shingle[self.offsets[:-1][counts > 0]] = True
        n_shingles = np.maximum(counts - width + 1, counts > 0)
        return mix64(hashes[is_shingle]), np.concatenate([[0], np.cumsum(n_shingles)])

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        shingles, offsets = self.shingles(width)
        return [distinct(shingles[start:end]) for start, end in pairwise(offsets)]

    def _blocks_at(self, byte_offsets: np.ndarray) -> np.ndarray:
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[
            byte_offsets
        ]


class HashIndex:
    """Lookup index over sorted hashes. A bitmap of their top bits rejects most misses before the binary search."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        bits = len(sorted_hashes).bit_length() + 4
        self._shift = 64 - bits
        self._bitmap = np.zeros(2**bits, bool)
        self._bitmap[sorted_hashes >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each match in ``probes`` and in the index."""
        candidates = np.flatnonzero(
            self._bitmap.take((probes >> self._shift).view(np.int64))
        )
        starts = np.searchsorted(self.hashes, probes[candidates])
        is_match = self.hashes.take(starts, mode="clip") == probes[candidates]
        candidates = candidates[is_match]
        starts = starts[is_match]
        n_matches = np.searchsorted(self.hashes, probes[candidates], "right") - starts
        offsets = np.cumsum(n_matches) - n_matches
        return np.repeat(candidates, n_matches), np.repeat(
            starts - offsets, n_matches
        ) + np.arange(n_matches.sum())
