"""Partitioning of vector space into cells with roughly equal row counts.

This is multidimensional range partitioning. Splits are chosen from bounded samples inside tasks, and
Spark then computes each cell's statistics from all rows. The splits assign each row to a cell and
determine which other cells may contain rows within a given distance of a query.

No single one-hot indicator of a high-cardinality column gives a balanced split, so a split may also separate one
set of categories from the rest. Rows on opposite sides then differ in two slots, and distance bounds include both.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.vectors import Vectors

UNDIVIDED = -1

# The map is sent to every task, so its size is capped (44 bytes per node). Leaves that are still
# oversized at the cap, or that cannot be split, have their rows spread randomly across several cells.
MAX_NODES = 2**21
_MAX_GROUPS = MAX_NODES // 8
_SAMPLE_PER_CELL = 64
_MAX_SAMPLE = 2**16
_CUT = [("start", "i4"), ("middle", "i4"), ("stop", "i4"), ("threshold", "f8")]
_NODE = np.dtype([*_CUT, ("low", "i8"), ("edge", "f8"), ("size", "i8")])


@dataclass(frozen=True)
class CellMap:
    """A binary partition tree for each group of rows that is too large for one cell.

    Node ``i`` is the root of ``groups[i]``. A node with ``low`` 0 is a leaf. An internal node routes values up
    to its ``threshold`` to node ``low`` and the rest to ``low + 1``. A child's ``edge`` is the split value
    among its rows that is closest to the parent's threshold.

    A row's split value is its largest entry in the slots from ``middle`` to ``stop``, minus its largest from
    ``start`` to ``middle``. A single-axis split uses only the first term.
    """

    groups: np.ndarray
    nodes: np.ndarray
    cell_rows: int

    def roots(self, groups: np.ndarray) -> np.ndarray:
        """Return the root node of each group, or ``UNDIVIDED``."""
        positions = np.searchsorted(self.groups, groups).clip(max=len(self.groups) - 1)
        return np.where(self.groups[positions] == groups, positions, UNDIVIDED)

    def descend(
        self, groups: pa.Array, features: pa.Array
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse the trees, yielding (row indices, child nodes, split values) for each level."""
        vectors = Vectors.of(features)
        nodes = self.roots(groups.to_numpy())
        rows = np.flatnonzero(nodes != UNDIVIDED)
        nodes = nodes[rows]
        while (is_internal := self.nodes["low"][nodes] > 0).any():
            rows = rows[is_internal]
            splits = self.nodes[nodes[is_internal]]
            split_values = _split_values(vectors, rows, splits)
            nodes = splits["low"] + (split_values > splits["threshold"])
            yield rows, nodes, split_values

    def leaves(self, groups: pa.Array, features: pa.Array) -> np.ndarray:
        """Return the leaf that contains each vector, or ``UNDIVIDED``."""
        leaves = self.roots(groups.to_numpy())
        for rows, nodes, _ in self.descend(groups, features):
            leaves[rows] = nodes
        return leaves

    def cells_per_leaf(self, leaves: np.ndarray | int) -> np.ndarray:
        """Return the number of cells in each leaf: one, unless the leaf is oversized."""
        return np.maximum(-(-self.nodes["size"][leaves] // self.cell_rows), 1)

    def cell_ids(self, leaves: np.ndarray | int, salts: np.ndarray) -> np.ndarray:
        """Return the cell id for each leaf and salt (the cell's index within its leaf)."""
        return leaves + salts * len(self.nodes)

    def cells_within(
        self, root: int, queries: Vectors, radius_pow: np.ndarray, power: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (cell, query indices) where the cell may hold a row with ``sum(|difference|**power) <= radius_pow``."""
        stack = [(root, np.arange(queries.n_rows), {})]
        while stack:
            node, query_idx, bounds = stack.pop()
            split = self.nodes[node]
            if split["low"] == 0:
                yield from (
                    (cell, query_idx)
                    for cell in self.cell_ids(
                        node, np.arange(self.cells_per_leaf(node))
                    )
                )
                continue
            split_values = _split_values(queries, query_idx, split)
            n_slot_ranges = 1 + (split["start"] < split["middle"])
            for child, sign in ((split["low"], 1), (split["low"] + 1, -1)):
                edge_distances = np.maximum(
                    sign * (split_values - self.nodes["edge"][child]), 0
                )
                child_bounds = _add_lower_bound(
                    bounds,
                    split["start"],
                    split["stop"],
                    n_slot_ranges * (edge_distances / n_slot_ranges) ** power,
                )
                in_range = sum(child_bounds.values()) <= radius_pow[query_idx]
                if in_range.any():
                    stack.append(
                        (
                            child,
                            query_idx[in_range],
                            {
                                slots: bound[in_range]
                                for slots, bound in child_bounds.items()
                            },
                        )
                    )


def _split_values(vectors: Vectors, rows: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return each row's split value, given one shared split or one split per row.

    For splits between sets of slots, negative entries count as 0.
    """
    upper = vectors.largest(rows, splits["middle"], splits["stop"])
    lower = vectors.largest(rows, splits["start"], splits["middle"])
    return np.where(
        splits["start"] < splits["middle"], upper.clip(min=0) - lower.clip(min=0), upper
    )


def _add_lower_bound(
    bounds: dict, start: int, stop: int, new_bound: np.ndarray
) -> dict:
    """Merge a lower bound into ``bounds``, keyed by slot range. Only bounds of disjoint ranges can be summed."""
    overlapping = [slots for slots in bounds if slots[0] < stop and start < slots[1]]
    starts, stops = zip((start, stop), *overlapping, strict=True)
    merged = np.maximum(new_bound, sum(bounds[slots] for slots in overlapping))
    return {slots: bounds[slots] for slots in bounds if slots not in overlapping} | {
        (min(starts), max(stops)): merged
    }


def fit_cells(rows: DataFrame, cell_rows: int) -> CellMap | None:
    """Partition every group with more than ``cell_rows`` rows, or return ``None`` if there is no such group.

    The input is scanned several times and must have a ``group`` hash, ``features`` and a uniform random ``draw``.
    """
    group_sizes_df = rows.groupBy("group").count().filter(F.col("count") > cell_rows)
    large_groups = (
        group_sizes_df.orderBy(F.desc("count"), "group")
        .limit(_MAX_GROUPS)
        .toArrow()
        .sort_by("group")
    )
    if large_groups.num_rows == 0:
        return None
    roots = np.zeros(large_groups.num_rows, _NODE)
    roots["size"] = large_groups["count"].to_numpy()
    cell_map = CellMap(large_groups["group"].to_numpy(), roots, cell_rows)
    n_processed = 0
    while (rates := _sampling_rates(cell_map, n_processed)).any():
        n_processed = len(cell_map.nodes)
        cell_map = _compute_node_stats(
            _split_oversized_leaves(cell_map, rows, rates), rows
        )
    return cell_map


def assign_cell(broadcast_map: Broadcast | None) -> Column:
    """Return each row's cell id from its ``group``, ``features`` and ``draw``, using a broadcast :class:`CellMap`."""
    if broadcast_map is None:
        return F.lit(UNDIVIDED).cast("bigint")

    @F.arrow_udf("bigint")
    def lookup_cell_ids(
        groups: pa.Array, features: pa.Array, draws: pa.Array
    ) -> pa.Array:
        cell_map = broadcast_map.value
        leaves = cell_map.leaves(groups, features)
        salts = (draws.to_numpy() * cell_map.cells_per_leaf(leaves)).astype(np.int64)
        return pa.array(
            np.where(leaves == UNDIVIDED, UNDIVIDED, cell_map.cell_ids(leaves, salts))
        )

    # Make the result non-nullable so joins do not evaluate the UDF again for a null check.
    return F.coalesce(lookup_cell_ids("group", "features", "draw"), F.lit(UNDIVIDED))


def _sampling_rates(cell_map: CellMap, n_processed: int) -> np.ndarray:
    """Return the sampling fraction for each leaf that needs further splitting, and 0 for all other nodes."""
    sizes = cell_map.nodes["size"]
    needs_split = (cell_map.nodes["low"] == 0) & (sizes > cell_map.cell_rows)
    needs_split[:n_processed] = False
    sample_sizes = np.where(
        needs_split,
        np.minimum(2 * _SAMPLE_PER_CELL * sizes / cell_map.cell_rows, _MAX_SAMPLE),
        0,
    )
    # Each split leaves at least an eighth of a cell's sample on either side, which limits the number of new nodes.
    sample_budget = (MAX_NODES - len(sizes)) * _SAMPLE_PER_CELL / 16
    sample_sizes *= min(1, sample_budget / max(sample_sizes.sum(), 1))
    return np.where(
        sample_sizes > _SAMPLE_PER_CELL, sample_sizes / np.maximum(sizes, 1), 0
    )


def _split_oversized_leaves(
    cell_map: CellMap, rows: DataFrame, rates: np.ndarray
) -> CellMap:
    """Sample the oversized leaves, build each leaf's subtree in a single task, and attach the subtrees to the map."""

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = cell_map.leaves(batch["group"], batch["features"])
            is_sampled = (leaves != UNDIVIDED) & (
                batch["draw"].to_numpy() < rates[leaves]
            )
            yield pa.record_batch(
                {"leaf": leaves, "draw": batch["draw"], "features": batch["features"]}
            ).filter(is_sampled)

    def build_subtree(leaf_sample: pa.Table) -> pa.Table:
        nodes = _choose_splits(Vectors.of(leaf_sample.sort_by("draw")["features"]))
        return pa.table({"leaf": leaf_sample["leaf"][:1], "nodes": [nodes.tobytes()]})

    schema = f"leaf bigint, draw double, features {dict(rows.dtypes)['features']}"
    samples_df = rows.select("group", "features", "draw").mapInArrow(
        sample_batches, schema
    )
    # The sampling rates limit both the sample size per leaf and the total node count of the subtrees.
    subtrees = (
        samples_df.groupBy("leaf")
        .applyInArrow(build_subtree, "leaf bigint, nodes binary")
        .collect()
    )
    node_arrays = [cell_map.nodes.copy()]
    n_nodes = len(cell_map.nodes)
    for leaf, node_bytes in sorted(subtrees):
        subtree = np.frombuffer(node_bytes, _NODE).copy()
        subtree["low"][subtree["low"] > 0] += n_nodes - 1
        subtree["size"][0] = cell_map.nodes["size"][leaf]
        node_arrays[0][leaf] = subtree[0]
        node_arrays.append(subtree[1:])
        n_nodes += len(subtree) - 1
    return replace(cell_map, nodes=np.concatenate(node_arrays))


def _choose_splits(sample: Vectors) -> np.ndarray:
    """Repeatedly split a sample where its variance is highest, until each partition represents one cell."""
    blocks = _indicator_blocks(sample)
    queue = deque([sample])
    nodes = []
    while queue:
        partition = queue.popleft()
        nodes.append(np.zeros((), _NODE))
        if partition.n_rows > _SAMPLE_PER_CELL and (
            candidates := [*_axis_splits(partition), *_block_splits(partition, blocks)]
        ):
            nodes[-1] = np.array(
                (*max(candidates)[1:], len(nodes) + len(queue), 0, 0), _NODE
            )
            rows = np.arange(partition.n_rows)
            is_high = _split_values(partition, rows, nodes[-1]) > nodes[-1]["threshold"]
            queue += [partition.take(rows[~is_high]), partition.take(rows[is_high])]
    return np.stack(nodes)


def _axis_splits(partition: Vectors) -> Iterator[tuple]:
    """Yield each axis's variance and a candidate split at its mean.

    Values are clipped to their middle 75% so that outliers do not get cells of their own.
    """
    axes, n_entries = np.unique_counts(partition.slots)
    axes = axes[9 * n_entries >= partition.n_rows]
    if len(axes):
        values = partition.on_axes(axes)
        clipped = values.clip(
            *np.quantile(values, [1 / 8, 7 / 8], axis=0, method="nearest")
        )
        means = clipped.mean(axis=0)
        is_splittable = (clipped.min(axis=0) <= means) & (means < clipped.max(axis=0))
        columns = (clipped.var(axis=0), axes, axes, axes + 1, means)
        yield from zip(*(column[is_splittable] for column in columns), strict=True)


def _block_splits(partition: Vectors, blocks: list[tuple[int, int]]) -> Iterator[tuple]:
    """Yield a score and the most balanced split for each block of one-hot indicators.

    The score grows with the number of categories left to separate, unless they never repeat, as with identifiers.
    """
    rows = np.arange(partition.n_rows)
    for start, stop in blocks:
        slots, counts = np.unique_counts(
            partition.slots[(start <= partition.slots) & (partition.slots < stop)]
        )
        if len(slots) > 1:
            frequencies = counts / counts.sum()
            middle = slots[1 + np.abs(np.cumsum(frequencies)[:-1] - 0.5).argmin()]
            high_fraction = (
                _split_values(
                    partition, rows, {"start": start, "middle": middle, "stop": stop}
                )
                > 0
            ).mean()
            if 1 / 8 <= high_fraction <= 7 / 8:
                yield 2 * high_fraction * (1 - high_fraction) * (
                    1 - frequencies @ frequencies
                ) * frequencies[counts > 1].sum(), start, middle, stop, 0.0


def _indicator_blocks(sample: Vectors) -> list[tuple[int, int]]:
    """Return the multi-slot ranges in which every row's absolute values sum to at most 1, as in one-hot encoding."""
    order = np.argsort(sample.slots)
    slots, counts = np.unique_counts(sample.slots)
    boundaries = [0]
    row_sums = np.zeros(sample.n_rows)
    for slot, entry_idx in zip(
        slots.tolist(), np.split(order, np.cumsum(counts)), strict=False
    ):
        rows = sample.rows[entry_idx]
        abs_values = np.abs(sample.values[entry_idx])
        if (row_sums[rows] + abs_values > 1 + 1e-9).any():
            boundaries.append(slot)
            row_sums[:] = 0
        row_sums[rows] += abs_values
    return [
        (start, stop)
        for start, stop in pairwise([*boundaries, sample.width])
        if stop - start > 1
    ]


def _compute_node_stats(cell_map: CellMap, rows: DataFrame) -> CellMap:
    """Compute every node's ``size`` and ``edge`` from the full dataset, so that pruning by edges is exact."""
    nodes = cell_map.nodes.copy()
    edge_signs = np.ones(len(nodes))
    edge_signs[nodes["low"][nodes["low"] > 0] + 1] = -1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(edge_signs), np.int64)
        edges = np.full(len(edge_signs), -np.inf)
        for batch in batches:
            for _, child_nodes, split_values in cell_map.descend(
                batch["group"], batch["features"]
            ):
                np.add.at(sizes, child_nodes, 1)
                np.maximum.at(
                    edges, child_nodes, split_values * edge_signs[child_nodes]
                )
        visited_nodes = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "node": visited_nodes,
                "size": sizes[visited_nodes],
                "edge": edges[visited_nodes],
            }
        )

    partial_stats_df = rows.select("group", "features").mapInArrow(
        aggregate_partition, "node bigint, size bigint, edge double"
    )
    node_stats = (
        partial_stats_df.groupBy("node")
        .agg(F.sum("size").alias("size"), F.max("edge").alias("edge"))
        .toArrow()
    )
    visited_nodes = node_stats["node"].to_numpy()
    nodes["size"][visited_nodes] = node_stats["size"].to_numpy()
    nodes["edge"][visited_nodes] = (
        node_stats["edge"].to_numpy() * edge_signs[visited_nodes]
    )
    return replace(cell_map, nodes=nodes)
