"""Connected components by random contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.skew import join_salted
from cohortlab.runtime import materialize

MAX_LOCAL_EDGES = 200_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for each node in the graph.

    ``edges_df`` is a materialized edge list (``a``, ``b``). Each round merges every node into its neighbour with
    the lowest random priority, which shrinks any graph, even a chain, by a constant factor. Rounds repeat until
    the remaining edges fit in a single task.
    """
    labels_df = materialize(_label_by_contraction(edges_df, round_no=0))
    component_ids_df = labels_df.groupBy("label").agg(
        F.min("node").alias("component_id")
    )
    return materialize(
        join_salted(labels_df, component_ids_df, ["label"]).select(
            F.col("node").alias("doc_id"), "component_id"
        )
    )


def _label_by_contraction(edges_df: DataFrame, round_no: int) -> DataFrame:
    """Assign each ``node`` a ``label`` that uniquely identifies its connected component."""
    endpoints_df = edges_df.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    min_priority = F.least(
        *(
            F.struct(
                F.xxhash64(end, F.lit(round_no)).alias("lot"), F.col(end).alias("id")
            )
            for end in "ab"
        )
    )
    clusters_df = materialize(
        endpoints_df.groupBy("node").agg(F.min(min_priority)["id"].alias("cluster"))
    )

    contracted_df = edges_df
    for end in "ab":
        mapped_df = join_salted(
            contracted_df,
            clusters_df.withColumnRenamed("node", end),
            [end],
            like=edges_df,
        )
        contracted_df = mapped_df.drop(end).withColumnRenamed("cluster", end)
    contracted_df = contracted_df.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    contracted_df = materialize(contracted_df.distinct())

    n_remaining = contracted_df.count()
    if n_remaining == 0:
        return clusters_df.withColumnRenamed("cluster", "label")
    if n_remaining <= MAX_LOCAL_EDGES:
        cluster_labels_df = contracted_df.coalesce(1).mapInArrow(
            _label_local_components, "node bigint, label bigint"
        )
    else:
        cluster_labels_df = _label_by_contraction(contracted_df, round_no + 1)
    joined_df = join_salted(
        clusters_df,
        cluster_labels_df.withColumnRenamed("node", "cluster"),
        ["cluster"],
        "left",
    )
    return joined_df.select("node", F.coalesce("label", "cluster").alias("label"))


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label a small graph's components in memory using union-find with path compression."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique_inverse(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
    )
    parents = np.arange(len(nodes))
    while np.ptp(roots := parents[endpoints], axis=0).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    yield pa.record_batch({"node": nodes, "label": nodes[parents]})
