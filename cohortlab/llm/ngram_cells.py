"""Binary encoding of n-gram counts in bulk, so a shuffle moves about six bytes per n-gram instead of a Spark row.

A *cell* holds the sorted keys and counts for one block of documents in one hash partition. The low four bytes of each
key are stored raw and the high bits are delta-encoded; counts of one are omitted.
"""

import numpy as np
import pyarrow as pa

CELL_COLUMNS = "low_bits binary, steps binary, counts binary"


def pack_cells(
    keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Encode keys and counts as cell columns, with cells delimited by ``offsets``. Cells must be non-empty."""
    high_bits = (keys >> 32).view(np.int64)
    has_explicit_count = counts != 1
    deltas = np.diff(high_bits, prepend=0)
    deltas[offsets[:-1]] = high_bits[offsets[:-1]]
    explicit_indices = np.flatnonzero(has_explicit_count)
    return {
        "low_bits": _binary_column(keys.astype("<u4"), 4 * offsets),
        "steps": pack_numbers(2 * deltas + has_explicit_count, offsets),
        "counts": pack_numbers(
            counts.take(explicit_indices), np.searchsorted(explicit_indices, offsets)
        ),
    }


def unpack_cells(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode cells into concatenated keys and counts, plus the cell offsets."""
    low_bits = cells["low_bits"].to_pylist()
    offsets = np.cumsum([0, *map(len, low_bits)]) // 4
    flagged_deltas = unpack_numbers(cells["steps"])
    prefix_sums = np.concatenate([[0], np.cumsum(flagged_deltas >> 1)])
    high_bits = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    counts = np.ones(len(high_bits), np.int64)
    counts[np.flatnonzero(flagged_deltas & 1 == 1)] = unpack_numbers(cells["counts"])
    return (
        high_bits.view(np.uint64) << 32 | np.frombuffer(b"".join(low_bits), "<u4"),
        counts,
        offsets,
    )


def pack_numbers(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as varints (unsigned LEB128), one binary value per offset range."""
    sizes = np.ones(len(numbers), np.int8)
    for shift in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        sizes += numbers >= 1 << shift
    byte_offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(numbers):
        has_more = numbers > 127
        data[positions] = numbers.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        numbers = numbers.take(pending) >> 7
        positions = positions.take(pending) + 1
    return _binary_column(data, byte_offsets[offsets])


def unpack_numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a varint column written by :func:`pack_numbers` into a flat array."""
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    positions = np.concatenate([[0], np.flatnonzero(data < 128) + 1])[:-1]
    first_bytes = data.take(positions)
    numbers = (first_bytes & 127).astype(np.int64)
    pending = np.flatnonzero(first_bytes > 127)
    byte_index = 1
    while len(pending):
        next_bytes = data[positions[pending] + byte_index]
        numbers[pending] |= (next_bytes & 127).astype(np.int64) << 7 * byte_index
        pending = pending[next_bytes > 127]
        byte_index = byte_index + 1
    return numbers


def _binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
