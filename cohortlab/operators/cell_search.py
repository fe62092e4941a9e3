"""Per-task search for the nearest-neighbour join: compare a bounded batch of queries with one bounded cell."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa

from cohortlab.functions.vectors import Vectors, to_lists
from cohortlab.operators.cells import CellMap

DENSE_SLOTS = 64
_BLOCK_ROWS, _HOME_ROWS = 384, 3072
_PAIRS_PER_TILE, _PAIRS_HELD = 2**17, 2**20
_VALUES_PER_STEP = 2**15
_SLICES_PER_NEIGHBOUR = 4
_ROUNDING = 1e-9

# Lower bounds are computed in float32. These are the rounding tolerance and the range in which it is valid.
_BOUND_ROUNDING, _BOUND_RANGE = 2e-5, 1e30

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class Cell:
    """A search index over one cell's rows, which are sorted by id. Distance ties go to the earlier row."""

    def __init__(self, rows: pa.Table):
        self._neighbours = rows["neighbour"].combine_chunks()
        self._vectors = Vectors.of(rows["features"])
        self._head = self._vectors.on_axes(
            np.arange(min(self._vectors.width, DENSE_SLOTS))
        )
        self._blocks = _Block(self._head, np.arange(rows.num_rows))

    def finds(
        self, queries: Vectors, radius: np.ndarray, k: int, power: int
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return up to k neighbours within each query's radius, nearest first, and the updated radii.

        A query's radius shrinks to its k-th distance if k neighbours are found.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            calculator = _DistanceCalculator(queries, self._vectors, self._head, power)
            query_idx, distances, row_idx = calculator.closest(self._blocks, radius, k)
        field_names = ["distance", *(field.name for field in self._neighbours.type)]
        neighbours = pa.StructArray.from_arrays(
            [distances, *self._neighbours.take(row_idx).flatten()], field_names
        )
        return to_lists(
            neighbours, np.bincount(query_idx, minlength=queries.n_rows)
        ), _shrink_radii(radius, query_idx, distances, k)


def route_to_neighbour_cells(
    cell_map: CellMap,
    group: int,
    home_cell: int,
    queries: Vectors,
    radius: np.ndarray,
    power: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell other than ``home_cell`` with the indices of the queries whose radius may overlap it."""
    root = int(cell_map.roots(np.array([group]))[0])
    candidate_cells = cell_map.cells_within(
        root, queries, radius**power * (1 + _ROUNDING), power
    )
    return (
        (cell, query_idx) for cell, query_idx in candidate_cells if cell != home_cell
    )


class _Block:
    """A k-d tree node. Rows are split recursively on the highest-variance axis so queries can skip distant blocks."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        self.rows, self._halves = rows, []
        if len(rows) > _BLOCK_ROWS:
            sample = np.sort(vectors[rows[:: len(rows) // 64]], axis=0)
            sample = sample.clip(sample[len(sample) // 8], sample[-len(sample) // 8])
            self._axis = sample.var(axis=0).argmax()
            self._threshold = sample[:, self._axis].mean()
            values = vectors[rows, self._axis]
            is_high = values > self._threshold
            if not 1 / 32 < is_high.mean() < 31 / 32:
                is_high = np.arange(len(rows)) >= len(rows) // 2
            for mask in (~is_high, is_high):
                self._halves.append(
                    (
                        type(self)(vectors, rows[mask]),
                        values[mask].min(),
                        values[mask].max(),
                    )
                )

    def homes(
        self, queries: np.ndarray, query_idx: np.ndarray, fewest: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Route queries to nearby blocks of at least ``fewest`` rows, yielding (query indices, row indices)."""
        if len(self.rows) > _HOME_ROWS and all(
            len(child.rows) >= fewest for child, _, _ in self._halves
        ):
            is_high = queries[query_idx, self._axis] > self._threshold
            for (child, _, _), mask in zip(
                self._halves, (~is_high, is_high), strict=True
            ):
                yield from child.homes(queries, query_idx[mask], fewest)
        elif len(self.rows) >= fewest and len(query_idx):
            yield query_idx, self.rows

    def within(
        self, queries: np.ndarray, bbox: np.ndarray, radius_pow: np.ndarray, power: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, row indices) for each leaf block that may lie within those queries' radii.

        ``bbox`` holds the minimum and maximum of every axis, and ``radius_pow`` is ``radius**power``.
        """
        values_by_axis = queries.T.copy()
        stack = [
            (
                self,
                bbox,
                np.arange(len(queries)),
                _distances_to_interval(queries, *bbox.T, power).sum(axis=1),
            )
        ]
        while stack:
            block, bbox, query_idx, bounds = stack.pop()
            in_range = ~(bounds > radius_pow[query_idx] * (1 + _ROUNDING))
            query_idx = query_idx[in_range]
            bounds = bounds[in_range]
            if len(query_idx) and not block._halves:
                yield query_idx, block.rows
            elif len(query_idx):
                values = values_by_axis[block._axis][query_idx]
                parent_axis_bounds = _distances_to_interval(
                    values, *bbox[block._axis], power
                )
                for child, low, high in block._halves:
                    child_bbox = bbox.copy()
                    child_bbox[block._axis] = low, high
                    stack.append(
                        (
                            child,
                            child_bbox,
                            query_idx,
                            bounds
                            + (
                                _distances_to_interval(values, low, high, power)
                                - parent_axis_bounds
                            ),
                        )
                    )


def _distances_to_interval(
    values: np.ndarray, low: np.ndarray | float, high: np.ndarray | float, power: int
) -> np.ndarray:
    return np.abs(values - values.clip(low, high)) ** power


class _SparseDistanceCalculator:
    """Sparse counterpart of :class:`_DistanceCalculator`. Cost scales with stored entries, not vector width."""

    def __init__(self, queries: Vectors, vectors: Vectors, power: int):
        self._points = queries
        self._vectors = vectors
        self._power = power
        # For values in [0, 1], the squared difference is also a lower bound on the absolute difference.
        self._ours, self._theirs = (
            side if power == 2 else replace(side, values=side.values.clip(0, 1))
            for side in (queries, vectors)
        )
        self._our_norms, self._their_norms = (
            np.bincount(side.rows, side.values**2, side.n_rows) * (1 - _ROUNDING)
            for side in (self._ours, self._theirs)
        )

    def lower_bounds(self, tile: np.ndarray, rows: np.ndarray) -> np.ndarray:
        queries = self._ours.take(tile)
        candidates = self._theirs.take(rows)
        axes = np.unique_counts(queries.slots).values
        return (
            self._our_norms[tile, None]
            + self._their_norms[rows]
            - 2 * queries.on_axes(axes) @ candidates.on_axes(axes).T
        )

    def measure(self, query_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        queries = self._points.take(query_idx)
        candidates = self._vectors.take(row_idx)
        keys, inverse_idx = np.unique_inverse(
            np.concatenate([queries.keys, candidates.keys])
        )
        differences = np.bincount(
            inverse_idx, np.concatenate([queries.values, -candidates.values])
        )
        return np.bincount(
            keys >> 32, np.abs(differences) ** self._power, len(query_idx)
        )


class _DistanceCalculator:
    """Computes ``sum(|difference|**power)`` between queries and a cell's vectors.

    Cheap lower bounds prune most candidates. Distances to the rest are computed from direct differences, so
    zeros and ties are exact. The leading slots, which hold the numeric features, are compared as dense
    matrices and any remaining slots as sparse vectors.
    """

    def __init__(
        self,
        queries: Vectors,
        cell_vectors: Vectors,
        dense_vectors: np.ndarray,
        power: int,
    ):
        self._tail = None
        if cell_vectors.width > DENSE_SLOTS:
            self._tail = _SparseDistanceCalculator(
                *(
                    side.where(side.slots >= DENSE_SLOTS)
                    for side in (queries, cell_vectors)
                ),
                power,
            )
        self._points = dense_queries = queries.on_axes(
            np.arange(dense_vectors.shape[1])
        )
        self._vectors = dense_vectors
        self._power = power
        self._box = np.column_stack(
            [dense_vectors.min(axis=0), dense_vectors.max(axis=0)]
        )
        sample = np.sort(dense_vectors[:: 1 + len(dense_vectors) // 256], axis=0)
        low, median, high = sample[
            [len(sample) // 32, len(sample) // 2, -1 - len(sample) // 32]
        ]
        is_wide = (high - low > 1) & (power == 1)
        bbox_distances = 0.0
        if power == 1:
            # Within a span of 1, the squared difference is a lower bound on the absolute difference. Clipping outliers
            # to that span only reduces differences, and a query's distance to the cell's bounding box is part of
            # its distance to every vector in the cell.
            bbox_distances = _distances_to_interval(
                dense_queries, *self._box.T, power
            ).sum(axis=1)
            clip_min = np.minimum(low, self._box[:, 1] - 1)
            clip_range = np.where(is_wide, -np.inf, clip_min), np.where(
                is_wide, np.inf, clip_min + 1
            )
            dense_queries = dense_queries.clip(*self._box.T).clip(*clip_range)
            dense_vectors = dense_vectors.clip(*clip_range)
            is_wide |= np.ptp(dense_vectors, axis=0) > 1 + _ROUNDING
        # A single matrix product gives the squared differences over all narrow axes.
        query_narrow, query_norms, self._our_wide = _lower_bound_terms(
            dense_queries - median, is_wide, bbox_distances
        )
        cell_narrow, cell_norms, self._their_wide = _lower_bound_terms(
            dense_vectors - median, is_wide
        )
        self._our_factors = np.column_stack(
            [query_narrow, query_norms, np.ones_like(query_norms)]
        )
        self._their_factors = np.column_stack(
            [-2 * cell_narrow, np.ones_like(cell_norms), cell_norms]
        )

    def closest(self, tree: _Block, radius: np.ndarray, k: int) -> Pairs:
        """Return (query indices, distances, row indices) for up to k neighbours within each radius, nearest first."""
        radius_pow = radius**self._power
        initial_blocks = tree.homes(
            self._points,
            np.flatnonzero(np.isinf(radius_pow)),
            _SLICES_PER_NEIGHBOUR * k,
        )
        for tile, rows, bounds in self._lower_bounds(initial_blocks):
            radius_pow[tile] = (
                self._measure(
                    tile.repeat(k), rows[_approximate_top_k(bounds, k).ravel()]
                )
                .reshape(-1, k)
                .max(axis=1)
            )
        radius = np.fmin(radius, (radius_pow * (1 + _ROUNDING)) ** (1 / self._power))

        buffered_pairs = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
        n_new = 0
        for tile, rows, bounds in self._lower_bounds(
            tree.within(self._points, self._box, radius_pow, self._power)
        ):
            limits = (
                radius_pow[tile, None] * (1 + _BOUND_ROUNDING) + 1 / _BOUND_RANGE
            ).astype(bounds.dtype)
            # Out-of-range bounds are NaN and compare false, so they never prune a candidate.
            query_idx, row_idx = np.divmod(
                np.flatnonzero(~(bounds > limits)), len(rows)
            )
            query_idx = tile[query_idx]
            row_idx = rows[row_idx]
            distances = self._measure(query_idx, row_idx) ** (1 / self._power)
            in_range = distances <= radius[query_idx]
            buffered_pairs.append(
                (query_idx[in_range], distances[in_range], row_idx[in_range])
            )
            if (n_new := n_new + np.count_nonzero(in_range)) > _PAIRS_HELD:
                buffered_pairs = [self._best(buffered_pairs, k)]
                n_new = 0
                radius = _shrink_radii(radius, *buffered_pairs[0][:2], k)
                np.fmin(radius_pow, radius**self._power, out=radius_pow)
        return self._best(buffered_pairs, k)

    def _best(self, pairs: list[Pairs], k: int) -> Pairs:
        """Return each query's k nearest pairs. Sorting one packed key is much faster than sorting by three keys."""
        query_idx, distances, row_idx = (
            np.concatenate(parts) for parts in zip(*pairs, strict=True)
        )
        unique_distances = np.unique(distances)
        shape = (len(self._points), len(unique_distances) + 1, len(self._vectors))
        keys = np.sort(
            np.ravel_multi_index(
                (query_idx, np.searchsorted(unique_distances, distances), row_idx),
                shape,
            )
        )
        counts = np.bincount(query_idx)
        rank = np.arange(len(keys)) - (np.cumsum(counts) - counts).repeat(counts)
        query_idx, distance_idx, row_idx = np.unravel_index(keys[rank < k], shape)
        return query_idx, unique_distances[distance_idx], row_idx

    def _lower_bounds(
        self, candidate_blocks: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Split each block's queries into tiles and yield (query indices, row indices, pairwise lower bounds)."""
        for query_idx, rows in candidate_blocks:
            block_factors = self._their_factors[rows].T
            block_wide = self._their_wide[rows].T.copy()
            tile_size = 1 + _PAIRS_PER_TILE // len(rows)
            for tile in (
                query_idx[start : start + tile_size]
                for start in range(0, len(query_idx), tile_size)
            ):
                bounds = self._our_factors.take(tile, axis=0) @ block_factors
                differences = np.empty_like(bounds)
                for query_values, block_values in zip(
                    self._our_wide[tile].T, block_wide, strict=True
                ):
                    bounds += np.abs(
                        np.subtract.outer(query_values, block_values, out=differences),
                        out=differences,
                    )
                yield tile, rows, (
                    bounds + self._tail.lower_bounds(tile, rows)
                    if self._tail
                    else bounds
                )

    def _measure(self, query_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        sums = np.empty(len(query_idx))
        batch_size = 1 + _VALUES_PER_STEP // self._points.shape[1]
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            differences = self._points.take(query_idx[batch], axis=0)
            differences -= self._vectors.take(row_idx[batch], axis=0)
            sums[batch] = (np.abs if self._power == 1 else np.square)(
                differences, out=differences
            ).sum(axis=1)
            if self._tail:
                sums[batch] += self._tail.measure(query_idx[batch], row_idx[batch])
        return sums


def _lower_bound_terms(
    centred: np.ndarray, is_wide: np.ndarray, norm_offset: np.ndarray | float = 0.0
) -> Iterator[np.ndarray]:
    """Return the narrow axes, their squared norms (reduced to cover rounding error) and the wide axes, as float32."""
    narrow = centred.compress(~is_wide, axis=1)
    wide = centred.compress(is_wide, axis=1)
    norms = np.einsum("ij,ij->i", narrow, narrow) + norm_offset
    magnitude = norms + np.abs(wide).sum(axis=1)
    adjusted_norms = np.where(
        magnitude < _BOUND_RANGE, norms - _BOUND_ROUNDING * magnitude, np.nan
    )
    return (terms.astype(np.float32) for terms in (narrow, adjusted_norms, wide))


def _shrink_radii(
    radius: np.ndarray, query_idx: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the radii, set to the k-th distance for queries with k neighbours. The pairs must be sorted."""
    counts = np.bincount(query_idx, minlength=len(radius))
    radius = radius.copy()
    radius[counts == k] = distances[np.cumsum(counts)[counts == k] - 1]
    return radius


def _approximate_top_k(bounds: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of k near-lowest bounds per query. Per-slice minima are much cheaper than a partial sort."""
    n_slices = _SLICES_PER_NEIGHBOUR * k
    slice_size = bounds.shape[1] // n_slices
    slices = bounds[:, : n_slices * slice_size].reshape(-1, n_slices, slice_size)
    min_idx = slices.argmin(axis=2) + slice_size * np.arange(n_slices)
    order = np.take_along_axis(bounds, min_idx, axis=1).argpartition(k - 1, axis=1)
    return np.take_along_axis(min_idx, order[:, :k], axis=1)
