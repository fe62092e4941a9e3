"""Tests for nearest-neighbour search within a large cell and for the data shuffled by the neighbour join."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlab.functions.vectors import Vectors, from_matrix
from cohortlab.operators import cell_search
from cohortlab.operators.neighbours import NeighbourIndex
from tests.helpers import create_vectors_df
from tests.test_neighbours import METRICS, VECTOR_GENERATORS, _brute_force_neighbours

EXTREME_VALUE_GENERATORS = {
    "beyond single precision": lambda rng, n: rng.normal(size=(n, 3)) * 1e25,
    "below single precision": lambda rng, n: rng.normal(size=(n, 3)) * 1e-25,
    "fine steps on a long axis": lambda rng, n: rng.random((n, 2))
    + rng.integers(0, 3, (n, 2)) * 1e7,
}


def assert_cell_search_is_exact(corpus, queries, power, k=7):
    neighbours = pa.StructArray.from_arrays([np.arange(len(corpus))], ["neighbour_id"])
    corpus, queries = corpus.astype(float), queries.astype(float)
    cell = cell_search.Cell(
        pa.table({"features": from_matrix(corpus), "neighbour": neighbours})
    )
    actual, radii = cell.finds(
        Vectors.of(from_matrix(queries)), np.full(len(queries), np.inf), k, power
    )
    distances = np.stack(
        [
            (np.abs(corpus - query) ** power).sum(axis=1) ** (1 / power)
            for query in queries
        ]
    )
    expected = np.argsort(distances, kind="stable")[:, :k]
    assert (
        actual.flatten().field("neighbour_id").to_pylist() == expected.ravel().tolist()
    )
    assert radii.tolist() == np.sort(distances)[:, k - 1].tolist()


@pytest.mark.filterwarnings("ignore:overflow")
@pytest.mark.parametrize("power", [1, 2])
@pytest.mark.parametrize("shape", VECTOR_GENERATORS | EXTREME_VALUE_GENERATORS)
def test_multi_block_cell_search_is_exact(shape, power, monkeypatch):
    monkeypatch.setattr(cell_search, "_PAIRS_HELD", 300)
    rng = np.random.default_rng(0)
    generate_vectors = (VECTOR_GENERATORS | EXTREME_VALUE_GENERATORS)[shape]
    assert_cell_search_is_exact(
        generate_vectors(rng, 4000), generate_vectors(rng, 60), power
    )


def test_query_is_shuffled_to_other_cells_once_for_all_metrics(spark, checkpointed):
    rng = np.random.default_rng(1)
    corpus, queries = (VECTOR_GENERATORS["many ties"](rng, n) for n in (800, 50))
    index = NeighbourIndex.build(create_vectors_df(spark, corpus), 5, cell_rows=100)
    results = index.nearest(
        create_vectors_df(spark, queries).withColumn("metrics", F.lit(list(METRICS)))
    ).collect()
    actual = [
        (row.id, row.metric, rank, *neighbour[::-1])
        for row in results
        for rank, neighbour in enumerate(row.found, start=1)
    ]
    expected = _brute_force_neighbours(queries, corpus, np.arange(800), 5)
    assert len(results) == 100 and sorted(
        (*row[:3], *row[-2:]) for row in actual
    ) == sorted(expected)
    (home_cell_df,) = (df for df in checkpointed if "cells" in df.columns)
    assert 0 < home_cell_df.filter(F.col("features").isNotNull()).count() <= 50


def test_search_on_factor_scores_prunes_most_candidate_pairs(monkeypatch):
    original_lower_bounds = cell_search._DistanceCalculator._lower_bounds
    pair_counts = []

    def spy_lower_bounds(calculator, candidates):
        for tile, rows, bounds in original_lower_bounds(calculator, candidates):
            pair_counts.append(bounds.size)
            yield tile, rows, bounds

    monkeypatch.setattr(
        cell_search._DistanceCalculator, "_lower_bounds", spy_lower_bounds
    )
    rng = np.random.default_rng(2)
    vectors = np.hstack(
        [
            rng.normal(size=(30_100, 3)) * [20, 3, 1],
            np.eye(4)[rng.integers(0, 4, 30_100)],
        ]
    )
    assert_cell_search_is_exact(vectors[100:], vectors[:100], power=2)
    assert sum(pair_counts) < 0.2 * 100 * 30_000


def test_rare_outliers_do_not_add_a_pass_per_dimension():
    rng = np.random.default_rng(3)
    matrix = VECTOR_GENERATORS["many ties"](rng, 4000).astype(float)
    matrix[:, :8] = np.where(
        rng.random((4000, 8)) < 0.005, rng.choice([-1, 2], (4000, 8)), matrix[:, :8]
    )
    vectors = Vectors.of(from_matrix(matrix))
    assert (
        cell_search._DistanceCalculator(vectors, vectors, matrix, 1)._our_wide.shape[1]
        == 2
    )
    assert_cell_search_is_exact(
        matrix, np.vstack([matrix[:200], matrix[:50] * 3 - 1]), power=1
    )


def test_partition_size_stays_bounded_as_query_count_grows(spark, monkeypatch):
    monkeypatch.setattr("cohortlab.operators.neighbours.QUERIES_PER_TASK", 50)
    index = NeighbourIndex.build(create_vectors_df(spark, np.c_[np.arange(10)]), 1)
    for n_queries in (1000, 4000):
        queries_df = spark.range(n_queries).withColumns(
            {"features": F.array(F.lit(1.0)), "metric": F.lit("euclidean")}
        )
        partition_sizes = [
            n
            for _, n in index.search_each(queries_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == n_queries and max(partition_sizes) < 7 * 50
