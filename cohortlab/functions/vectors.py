"""Conversions between Arrow columns of dense or sparse vectors and NumPy, for use on executors."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

_VALUES_PER_MATRIX = 2**22

ArrowColumn = pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class Vectors:
    """The non-zero entries of ``n_rows`` vectors in coordinate (COO) format, sorted by row and then by slot."""

    n_rows: int
    width: int
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: ArrowColumn) -> Self:
        """Build from a dense or sparse Arrow column. Vector sizes may differ; ``width`` is the maximum."""
        vectors = _combine_chunks(vectors)
        value_lists = (
            vectors.field("values") if pa.types.is_struct(vectors.type) else vectors
        )
        lengths = value_lists.value_lengths().to_numpy()
        values = value_lists.flatten().to_numpy()
        rows = np.repeat(np.arange(len(vectors)), lengths)
        if value_lists is vectors:
            sizes = lengths
            slots = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
        else:
            sizes = vectors.field("size").to_numpy()
            slots = vectors.field("slots").flatten().to_numpy()
        return cls(len(vectors), int(sizes.max(initial=0)), rows, slots, values).where(
            values != 0
        )

    @cached_property
    def keys(self) -> np.ndarray:
        """Sorted integer keys that pack each entry's row (high bits) and slot (low 32 bits)."""
        return self.rows << 32 | self.slots

    def where(self, mask: np.ndarray) -> Self:
        """Filter the entries by ``mask``, preserving the shape."""
        return type(self)(
            self.n_rows,
            self.width,
            self.rows[mask],
            self.slots[mask],
            self.values[mask],
        )

    def take(self, rows: np.ndarray) -> Self:
        """Select the given rows and reindex them from zero."""
        starts = np.searchsorted(self.rows, rows)
        lengths = np.searchsorted(self.rows, rows, "right") - starts
        new_rows = np.repeat(np.arange(len(rows)), lengths)
        entry_indices = (
            np.arange(len(new_rows)) + (starts - np.cumsum(lengths) + lengths)[new_rows]
        )
        return type(self)(
            len(rows),
            self.width,
            new_rows,
            self.slots[entry_indices],
            self.values[entry_indices],
        )

    def on_axes(self, slots: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one column for each of ``slots``, which must be in ascending order."""
        matrix = np.zeros((self.n_rows, len(slots)))
        mask = np.isin(self.slots, slots, kind="table")
        matrix[self.rows[mask], np.searchsorted(slots, self.slots[mask])] = self.values[
            mask
        ]
        return matrix

    def largest(
        self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return each row's maximum stored value in slots ``[start, stop)``, or 0 if none. ``rows`` must be sorted."""
        bounds = np.searchsorted(
            self.keys,
            np.column_stack([rows << 32 | starts, rows << 32 | stops]).ravel(),
        )
        return np.where(
            bounds[::2] < bounds[1::2],
            np.maximum.reduceat(np.append(self.values, 0), bounds)[::2],
            0,
        )


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a dense matrix with one row per vector."""
    if pa.types.is_struct(vectors.type):
        entries = Vectors.of(vectors)
        matrix = np.zeros((entries.n_rows, entries.width))
        matrix[entries.rows, entries.slots] = entries.values
        return matrix
    return _combine_chunks(vectors).flatten().to_numpy().reshape(len(vectors), -1)


def matrix_slices(vectors: pa.Array) -> Iterator[slice]:
    """Split a non-empty column of equal-length vectors into row slices whose dense matrices have bounded size."""
    width = (
        vectors[0]["size"].as_py()
        if pa.types.is_struct(vectors.type)
        else len(vectors[0])
    )
    step = 1 + _VALUES_PER_MATRIX // max(width, 1)
    return (slice(start, start + step) for start in range(0, len(vectors), step))


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
