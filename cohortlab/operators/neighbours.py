"""An exact k-nearest-neighbour join that compares each query with nearby rows only.

1. Among duplicate corpus vectors, only the k lowest ids are kept, since the rest can never be returned.
   If most queries are duplicates, they are also deduplicated before the search.
2. The corpus is partitioned into bounded cells of vector space.
3. Each query is shuffled to its home cell (the one containing it). The k-th distance there is its search radius.
4. It is then shuffled to the other cells that intersect that radius, and the results are merged.

Neither the queries nor the corpus are broadcast. Hot cells are replicated across as many tasks as needed, so each
task holds one cell and a bounded share of its queries. Cells are large, with further pruning inside each task, so few
queries need to probe other cells. Each query is shuffled as one row for all metrics, and its results as one array.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cohortlab.functions.draws import DEFAULT_SEED, uniform
from cohortlab.functions.sparse import width
from cohortlab.functions.vectors import Vectors, to_lists
from cohortlab.operators.cell_search import DENSE_SLOTS, Cell, route_to_neighbour_cells
from cohortlab.operators.cells import UNDIVIDED, CellMap, assign_cell, fit_cells
from cohortlab.operators.copies import (
    fingerprint,
    deduplicate_with_counts,
    is_mostly_duplicates,
)
from cohortlab.operators.skew import join_lookup
from cohortlab.operators.windows import top_per_group
from cohortlab.runtime import materialize, broadcast_object, task_count

# Metric -> exponent of the Minkowski distance.
POWERS = {"euclidean": 2, "manhattan": 1, "minkowski": 2}

CELL_ROWS, WIDE_CELL_ROWS = 32_768, 4096
QUERIES_PER_TASK = 32_768
FINDS_PER_TASK = 2**20


def with_metrics(queries: DataFrame, *metrics: str) -> DataFrame:
    """Repeat each query once per distance metric."""
    if unknown := set(metrics) - set(POWERS):
        raise ValueError(
            f"Unknown metrics {sorted(unknown)}; choose from {sorted(POWERS)}."
        )
    return queries.withColumn("metric", F.explode(F.lit(list(metrics))))


@dataclass(frozen=True)
class NeighbourIndex:
    """A reusable nearest-neighbour index over a materialized corpus partitioned into cells."""

    corpus: DataFrame
    shared_map: Broadcast | None
    k: int
    by: Sequence[str]

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        k: int,
        group_cols: Sequence[str] = (),
        cell_rows: int | None = None,
    ) -> Self:
        """Index rows with ``id``, ``features`` and any other columns that searches should return.

        With ``group_cols``, a query only matches rows that have the same values in those columns.
        """
        col_names = [
            "id",
            *(
                name
                for name in corpus.columns
                if name not in (*group_cols, "id", "features")
            ),
        ]
        neighbour_cols = [F.col(name).alias(f"neighbour_{name}") for name in col_names]
        pruned_df = top_per_group(
            corpus, [*fingerprint().values(), *group_cols], ["id"], k
        )
        index_df = _with_routing_columns(pruned_df, group_cols).select(
            *group_cols,
            "group",
            "draw",
            "features",
            F.struct(*neighbour_cols).alias("neighbour"),
        )
        index_df = materialize(index_df)
        cell_map = fit_cells(index_df, cell_rows or _target_cell_size(index_df))
        broadcast_map = (
            None
            if cell_map is None
            else broadcast_object(corpus.sparkSession, cell_map)
        )
        assigned_df = index_df.withColumn("cell", assign_cell(broadcast_map)).drop(
            "draw"
        )
        return cls(
            assigned_df if cell_map is None else materialize(assigned_df),
            broadcast_map,
            k,
            tuple(group_cols),
        )

    @property
    def cell_map(self) -> CellMap | None:
        """The cell boundaries, or ``None`` if every group fits in a single cell."""
        return None if self.shared_map is None else self.shared_map.value

    def search(
        self, queries: DataFrame, slack: float = 0.0, together: bool = False
    ) -> DataFrame:
        """Return the k nearest corpus rows for each query, or all of them if there are fewer than k.

        Queries need an ``id``, ``features`` in the same format as the corpus, and a ``metric``. The result has the
        query columns except ``features``, then ``distance``, the corpus columns prefixed with ``neighbour_``, and
        the rank in ``place``. Ties are broken by the lower ``neighbour_id``.

        A positive ``slack`` makes the search approximate by probing fewer cells. Reported distances are still
        exact, and at most ``1 + slack`` times the distance to the true neighbour of the same rank.

        With ``together``, the result is partitioned by ``id``, ``metric`` and the ``by`` columns before the
        neighbours are exploded, so a window over those columns avoids shuffling one row per neighbour.
        """
        search_fn = (
            self._search_distinct
            if is_mostly_duplicates(queries, ["metric", *self.by])
            else self.search_each
        )
        passthrough_cols = [name for name in queries.columns if name != "features"]
        pairs = search_fn(queries, slack, together).select(
            *passthrough_cols, F.posexplode("found").alias("place", "find")
        )
        return pairs.select(
            *passthrough_cols, "find.*", (F.col("place") + 1).alias("place")
        )

    def search_each(
        self, queries: DataFrame, slack: float = 0.0, together: bool = False
    ) -> DataFrame:
        """Like :meth:`search`, but skip query deduplication and return the neighbours in the ``found`` array."""
        return self.nearest(
            queries.withColumn("metrics", F.array("metric")).drop("metric"),
            slack,
            together,
        )

    def _search_distinct(
        self, queries: DataFrame, slack: float, together: bool
    ) -> DataFrame:
        """Run :meth:`search_each` on deduplicated queries and join the results back to all queries."""
        keys = ["metric", *self.by]
        distinct_queries = deduplicate_with_counts(queries, keys)
        results = self.search_each(
            distinct_queries.withColumns(fingerprint()), slack
        ).drop("id", "n_rows")
        keyed_queries = queries.withColumns(fingerprint()).drop("features")
        joined_df = join_lookup(
            keyed_queries, results, [*fingerprint(), *keys], nested="found"
        ).drop(*fingerprint())
        return (
            joined_df.repartition(
                self._tasks_for(distinct_queries, "n_rows"), "id", *keys
            )
            if together
            else joined_df
        )

    def nearest(
        self, queries: DataFrame, slack: float = 0.0, together: bool = False
    ) -> DataFrame:
        """Like :meth:`search_each`, but take a ``metrics`` array and return one row per query and ``metric``."""
        passthrough_cols = [
            name for name in queries.columns if name not in ("features", "metrics")
        ]
        probe_cols = [*passthrough_cols, "group", "features", "metrics"]
        result_cols = [*passthrough_cols, "metric", "found"]
        initial_radii = F.array_repeat(F.lit(math.inf), F.size("metrics")).alias(
            "radii"
        )
        routed_df = _with_routing_columns(queries, self.by).select(
            *probe_cols, assign_cell(self.shared_map).alias("cell"), initial_radii
        )
        home_results, n_home_tasks = self._visit(
            routed_df, passthrough_cols, self.shared_map, slack
        )
        keys = ["id", "metric", *self.by]
        if self.shared_map is None:
            return (
                home_results.repartition(n_home_tasks, *keys)
                if together
                else home_results
            )

        home_results = materialize(home_results)
        cross_cell_results, n_tasks = self._visit(
            home_results.select(*probe_cols, F.explode("cells").alias("cell"), "radii"),
            passthrough_cols,
        )
        partial_results = (
            home_results.filter(~F.col("settled"))
            .select(result_cols)
            .unionByName(cross_cell_results)
        )
        top_k = F.slice(
            F.sort_array(F.flatten(F.collect_list("found"))), 1, self.k
        ).alias("found")
        passthrough_aggs = (
            F.first(name).alias(name) for name in passthrough_cols if name not in keys
        )
        n_tasks = max(n_home_tasks, n_tasks)
        merged_df = (
            partial_results.repartition(n_tasks, *keys)
            .groupBy(*keys)
            .agg(top_k, *passthrough_aggs)
        )
        resolved_df = home_results.filter("settled").select(result_cols)
        # A union of co-partitioned inputs preserves their partitioning, so the merged results are not reshuffled.
        return (
            resolved_df.repartition(n_tasks, *keys) if together else resolved_df
        ).unionByName(merged_df)

    def _visit(
        self,
        probes: DataFrame,
        passthrough_cols: Sequence[str],
        routing_map: Broadcast | None = None,
        slack: float = 0.0,
    ) -> tuple[DataFrame, int]:
        """Search each query's assigned cell, and return the results and the number of tasks.

        With ``routing_map``, a query that is not yet ``settled`` gets an extra row with the ``cells`` to probe next.
        """
        probe_counts = materialize(self._demand(probes))
        sharded_df = self._with_shards(probes, probe_counts)
        neighbour_type = StructType(
            [
                StructField("distance", DoubleType()),
                *sharded_df.schema["neighbour"].dataType,
            ]
        )
        schema = StructType([sharded_df.schema[name] for name in passthrough_cols])
        schema = schema.add("metric", StringType()).add(
            "found", ArrayType(neighbour_type)
        )
        if routing_map is not None:
            probe_fields = [
                sharded_df.schema[name]
                for name in ("group", "features", "metrics", "radii")
            ]
            schema = (
                StructType([*schema, *probe_fields])
                .add("cells", ArrayType(LongType()))
                .add("settled", "boolean")
            )
        schema = schema.toNullable()
        search_args = (to_arrow_schema(schema), self.k, routing_map, slack)

        # An explicit partition count stops Spark from coalescing partitions that are small but compute-heavy.
        # It scales with the number of probes, since each task sorts its entire input.
        n_tasks = self._tasks_for(probe_counts, "n_visits")
        keys = [*self.by, "cell", "shard"]
        grouped = sharded_df.repartition(n_tasks, *keys).groupBy(*keys)
        return (
            grouped.applyInArrow(lambda rows: _search_cell(rows, *search_args), schema),
            n_tasks,
        )

    @property
    def _queries_per_task(self) -> int:
        return min(QUERIES_PER_TASK, 1 + FINDS_PER_TASK // self.k)

    def _tasks_for(self, counts: DataFrame, name: str) -> int:
        """Return the number of tasks needed for the total query count in column ``name``."""
        n_queries = counts.agg(F.sum(name)).first()[0] or 0
        return max(
            task_count(counts.sparkSession),
            math.ceil(n_queries / self._queries_per_task),
        )

    def _demand(self, probes: DataFrame) -> DataFrame:
        return probes.groupBy(*self.by, "cell").agg(F.count("*").alias("n_visits"))

    def _with_shards(
        self, probes: DataFrame, cell_counts: DataFrame | None = None
    ) -> DataFrame:
        """Salt hot cells: assign each probe to one ``shard`` and replicate the cell's corpus rows to all shards."""
        keys = [*self.by, "cell"]
        cell_counts = self._demand(probes) if cell_counts is None else cell_counts
        cell_counts = cell_counts.select(
            *keys, F.ceil(F.col("n_visits") / self._queries_per_task).alias("n_shards")
        )
        combined_df = join_lookup(
            probes.unionByName(self.corpus, allowMissingColumns=True), cell_counts, keys
        )
        query_shard = F.array(F.pmod(F.xxhash64("id"), "n_shards"))
        all_shards = F.sequence(F.lit(0), F.col("n_shards") - 1)
        shards = F.when(F.col("neighbour").isNull(), query_shard).otherwise(all_shards)
        return combined_df.withColumn("shard", F.explode(shards)).drop("n_shards")


def build_knn_graph(
    rows: DataFrame,
    k: int,
    group_cols: Sequence[str] = (),
    slack: float = 0.0,
    cell_rows: int | None = None,
) -> DataFrame:
    """Return each row's k nearest other rows by Euclidean distance, in the format of :meth:`NeighbourIndex.search`."""
    index = NeighbourIndex.build(
        rows.select(*group_cols, "id", "features"), k + 1, group_cols, cell_rows
    )
    neighbours = index.search(with_metrics(rows, "euclidean"), slack, together=True)
    edges = neighbours.filter(F.col("neighbour_id") != F.col("id"))
    return top_per_group(
        edges, ["id", "metric", *group_cols], ["distance", "neighbour_id"], k
    ).drop("metric")


def _target_cell_size(corpus: DataFrame) -> int:
    """Choose smaller cells for wide vectors: tasks prune on the leading dimensions only, while cell splits use all."""
    avg_width = corpus.agg(F.avg(width(corpus))).first()[0] or 0
    return CELL_ROWS if avg_width <= DENSE_SLOTS else WIDE_CELL_ROWS


def _with_routing_columns(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    group_hash = F.xxhash64(
        F.lit(0), *(F.col(name).cast("string") for name in group_cols)
    )
    return rows.withColumns(
        {"group": group_hash, "draw": uniform(DEFAULT_SEED, "cell", "id")}
    )


def _search_cell(
    rows: pa.Table,
    schema: pa.Schema,
    k: int,
    routing_map: Broadcast | None,
    slack: float,
) -> pa.Table:
    """Split a shard into query and corpus rows, and find each query's nearest neighbours within it."""
    corpus = rows.filter(rows["neighbour"].is_valid())
    queries = rows.filter(rows["neighbour"].is_null())
    if corpus.num_rows == 0 or queries.num_rows == 0:
        return schema.empty_table()
    cell = Cell(
        corpus.take(
            pc.sort_indices(pc.struct_field(corpus["neighbour"], "neighbour_id"))
        )
    )
    group = queries["group"][0].as_py()
    home_cell = queries["cell"][0].as_py()
    points = Vectors.of(queries["features"])
    metrics = queries["metrics"].combine_chunks()
    parent_indices = metrics.value_parent_indices().to_numpy()
    radii = pc.list_flatten(queries["radii"]).to_numpy().copy()
    passthrough = queries.select(schema.names[: schema.names.index("metric")])

    metric_results = []
    queries_by_cell = defaultdict(list)
    for metric in metrics.flatten().unique().to_pylist():
        metric_indices = np.flatnonzero(pc.equal(metrics.flatten(), metric))
        query_indices = parent_indices[metric_indices]
        power = POWERS[metric]
        metric_points = (
            points
            if len(query_indices) == points.n_rows
            else points.take(query_indices)
        )
        neighbours, radii[metric_indices] = cell.finds(
            metric_points, radii[metric_indices], k, power
        )
        metric_results.append((metric, query_indices, neighbours))
        if routing_map is not None and home_cell != UNDIVIDED:
            for target_cell, routed in route_to_neighbour_cells(
                routing_map.value,
                group,
                home_cell,
                metric_points,
                radii[metric_indices] / (1 + slack),
                power,
            ):
                queries_by_cell[target_cell].append(query_indices[routed])

    cells = _cells_per_query(queries_by_cell, queries.num_rows)
    is_resolved = cells.value_lengths().to_numpy() == 0
    result_tables = []
    for metric, query_indices, neighbours in metric_results:
        columns = {
            "metric": pa.repeat(metric, len(query_indices)),
            "found": neighbours,
            "settled": pa.array(is_resolved[query_indices]),
        }
        result_tables.append(
            _conform_to_schema(passthrough.take(query_indices), columns, schema).filter(
                neighbours.value_lengths().to_numpy() > 0
            )
        )
    if queries_by_cell:
        columns = {
            "cells": cells,
            "radii": to_lists(radii, metrics.value_lengths().to_numpy()),
        }
        result_tables.append(
            _conform_to_schema(queries, columns, schema).filter(~is_resolved)
        )
    return pa.concat_tables(result_tables)


def _cells_per_query(
    queries_by_cell: dict[int, list[np.ndarray]], n_queries: int
) -> pa.ListArray:
    """Invert a mapping of cells to query indices into a list of distinct cells per query."""
    distinct_indices = [
        np.flatnonzero(np.bincount(np.concatenate(arrays)))
        for arrays in queries_by_cell.values()
    ]
    query_indices = np.concatenate([np.empty(0, np.int64), *distinct_indices])
    cells = np.array(list(queries_by_cell), np.int64).repeat(
        [len(indices) for indices in distinct_indices]
    )
    return to_lists(
        cells[np.argsort(query_indices)],
        np.bincount(query_indices, minlength=n_queries),
    )


def _conform_to_schema(
    rows: pa.Table, columns: dict[str, pa.Array], schema: pa.Schema
) -> pa.Table:
    """Add or replace ``columns``, fill missing fields with nulls, and cast the table to ``schema``."""
    available_cols = dict(zip(rows.column_names, rows.columns, strict=True)) | columns
    null_cols = {
        field.name: pa.nulls(rows.num_rows, field.type)
        for field in schema
        if field.name not in available_cols
    }
    return pa.table(available_cols | null_cols).select(schema.names).cast(schema)
