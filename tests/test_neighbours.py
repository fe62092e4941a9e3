"""Test the k-NN join against brute force, using cells small enough to exercise every step."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.functions.sparse import entry, sparse
from cohortlab.functions.vectors import Vectors, from_matrix
from cohortlab.operators import cells, neighbours
from cohortlab.operators.neighbours import (
    POWERS,
    NeighbourIndex,
    build_knn_graph,
    with_metrics,
)
from cohortlab.queries.neighbours import knn_graph_approx
from cohortlab.queries.preparation import prepare_features
from tests.helpers import (
    assert_same_rows,
    to_pandas,
    collect_sorted_tuples,
    create_vectors_df,
)

METRICS = ("euclidean", "manhattan")


def _generate_questionnaire_vectors(rng, n):
    answers = rng.integers(0, 2, (n, 8))
    return np.column_stack([answers, answers.sum(axis=1), rng.integers(2, 40, n)])


def _generate_one_hot_vectors(rng, n):
    return np.eye(20)[rng.integers(0, 20, (n, 4))].reshape(n, 80)


def _generate_blended_one_hot_vectors(rng, n):
    return (
        _generate_one_hot_vectors(rng, n) * 3
        + _generate_one_hot_vectors(rng, n) * (rng.random((n, 80)) < 0.5)
    ) / 4


def _as_sparse(df):
    entries = F.transform("features", lambda value, slot: entry(slot, value))
    return df.withColumn("features", sparse(F.size("features"), entries))


VECTOR_GENERATORS = {
    "many ties": _generate_questionnaire_vectors,
    "continuous": lambda rng, n: rng.normal(size=(n, 4)) * [0.1, 1, 5, 0.3],
    "a third are copies": lambda rng, n: _generate_questionnaire_vectors(rng, n)
    * (np.arange(n) % 3 > 0)[:, None],
    "most are copies": lambda rng, n: _generate_questionnaire_vectors(rng, n)
    * (np.arange(n) % 4 == 0)[:, None],
    "far from the origin": lambda rng, n: _generate_questionnaire_vectors(rng, n)
    + 1e9 * (rng.random((n, 1)) < 0.97),
    "distances overflow": lambda rng, n: _generate_questionnaire_vectors(rng, n)
    + 1e200 * (rng.random((n, 1)) < 0.01),
    "no axis can be cut": lambda rng, n: np.eye(150)[rng.integers(0, 150, n)],
    "blends and gaps": _generate_blended_one_hot_vectors,
    "wide and signed": lambda rng, n: rng.integers(-4, 5, (n, 100))
    * (rng.random((n, 100)) < 0.03)
    / 4,
}


def _brute_force_neighbours(queries, corpus, ids, k):
    for metric in METRICS:
        for query_id, query in enumerate(np.asarray(queries, float)):
            distances = (np.abs(corpus - query) ** POWERS[metric]).sum(axis=1) ** (
                1 / POWERS[metric]
            )
            for rank, row_idx in enumerate(np.lexsort((ids, distances))[:k], start=1):
                yield query_id, metric, rank, int(ids[row_idx]), float(
                    distances[row_idx]
                )


def _collect_neighbours(neighbours_df):
    return collect_sorted_tuples(
        neighbours_df.select("id", "metric", "place", "neighbour_id", "distance")
    )


def _assert_search_is_exact(spark, generate_vectors, k=5, cell_rows=100):
    rng = np.random.default_rng(1)
    corpus = generate_vectors(rng, 1500)
    queries = generate_vectors(rng, 200)
    ids = rng.permutation(1500) - 700
    index = NeighbourIndex.build(
        create_vectors_df(spark, corpus, ids=ids), k, cell_rows=cell_rows
    )
    neighbours_df = index.search(
        with_metrics(create_vectors_df(spark, queries), *METRICS)
    )
    assert_same_rows(
        _collect_neighbours(neighbours_df),
        list(_brute_force_neighbours(queries, corpus, ids, k)),
    )
    assert (
        index.corpus.groupBy("cell").count().agg(F.max("count")).first()[0]
        <= 1.5 * cell_rows
    )
    return index


@pytest.mark.filterwarnings("ignore:overflow")
@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_knn_join_is_exact_with_bounded_cell_sizes(spark, shape, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 40)
    _assert_search_is_exact(spark, VECTOR_GENERATORS[shape])


def test_k_can_exceed_cell_size(spark):
    _assert_search_is_exact(spark, VECTOR_GENERATORS["continuous"], k=60, cell_rows=40)


def test_cells_are_refined_when_sample_is_too_small(spark, monkeypatch):
    monkeypatch.setattr(cells, "_MAX_SAMPLE", 150)
    assert (
        len(
            _assert_search_is_exact(
                spark, VECTOR_GENERATORS["continuous"]
            ).cell_map.nodes
        )
        > 30
    )


def test_knn_join_is_exact_when_cell_map_reaches_node_limit(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_NODES", 40)
    assert (
        len(
            _assert_search_is_exact(
                spark, VECTOR_GENERATORS["many ties"]
            ).cell_map.nodes
        )
        <= 40
    )


def test_groups_of_different_sizes_and_dimensions_are_searched_independently(spark):
    rng = np.random.default_rng(2)
    corpora = [rng.normal(size=shape) for shape in ((400, 2), (300, 5), (2, 3), (0, 4))]
    queries = [rng.normal(size=(30, corpus.shape[1])) for corpus in corpora]

    def union_sites(matrices):
        union_df, *other_dfs = (
            create_vectors_df(spark, matrix).withColumn("site", F.lit(site))
            for site, matrix in enumerate(matrices)
        )
        for df in other_dfs:
            union_df = union_df.union(df)
        return union_df

    index = NeighbourIndex.build(union_sites(corpora), 3, ["site"], cell_rows=80)
    neighbours_df = index.search(with_metrics(union_sites(queries), *METRICS))
    for site, corpus in enumerate(corpora):
        expected = list(
            _brute_force_neighbours(queries[site], corpus, np.arange(len(corpus)), 3)
        )
        assert_same_rows(
            _collect_neighbours(neighbours_df.filter(F.col("site") == site)), expected
        )


def test_search_prunes_most_cells(spark):
    points = np.random.default_rng(3).random((20_000, 2))
    cell_map = NeighbourIndex.build(
        create_vectors_df(spark, points), 5, cell_rows=200
    ).cell_map
    queries = Vectors.of(from_matrix(points[:1000]))
    queries_per_cell = [
        len(query_indices)
        for _, query_indices in cell_map.cells_within(
            0, queries, np.full(1000, 0.01**2), 2
        )
    ]
    assert len(queries_per_cell) > 100 and sum(queries_per_cell) < 2 * 1000


def test_scanned_fraction_decreases_as_categorical_corpus_grows(spark):
    rng = np.random.default_rng(5)
    scanned_fractions = []
    queries = _generate_one_hot_vectors(rng, 40)
    queries_df = with_metrics(
        _as_sparse(create_vectors_df(spark, queries)), "manhattan"
    )
    for n_rows in (60_000, 240_000):
        slots = rng.integers(0, 20, (n_rows, 4)) + 20 * np.arange(4)
        indicators = sparse(
            F.lit(80), F.transform("features", lambda slot: entry(slot, F.lit(1.0)))
        )
        index = NeighbourIndex.build(
            create_vectors_df(spark, slots).withColumn("features", indicators), 5
        )
        neighbours_pdf = to_pandas(index.search(queries_df), "id", "place")
        distances = np.stack(
            [8 - 2 * query[slots].sum(axis=1) for query in queries.astype(np.int8)]
        )
        assert list(neighbours_pdf.neighbour_id) == list(
            np.argsort(distances, kind="stable")[:, :5].ravel()
        )
        probes = index.cell_map.cells_within(
            0,
            Vectors.of(from_matrix(queries)),
            neighbours_pdf.distance.to_numpy()[4::5],
            1,
        )
        scanned_fractions.append(
            sum(
                index.cell_map.nodes["size"][cell] * len(query_indices)
                for cell, query_indices in probes
            )
            / (40 * n_rows)
        )
    assert (
        scanned_fractions[1] < 0.6 * scanned_fractions[0] and scanned_fractions[0] < 0.5
    )


def _compute_exact_distances(vectors, k):
    distances = np.stack(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    return distances, np.sort(distances)[:, :k]


@pytest.mark.parametrize("slack", [0.0, 0.5])
def test_slack_bounds_relative_distance_error(spark, slack):
    vectors = VECTOR_GENERATORS["a third are copies"](np.random.default_rng(4), 1200)
    graph_pdf = to_pandas(
        build_knn_graph(
            create_vectors_df(spark, vectors), 5, slack=slack, cell_rows=100
        ),
        "id",
        "place",
    )
    distances, nearest_distances = _compute_exact_distances(vectors, 5)
    np.testing.assert_allclose(
        graph_pdf.distance, distances[graph_pdf.id, graph_pdf.neighbour_id]
    )
    assert (graph_pdf.distance <= nearest_distances.ravel() * (1 + slack) + 1e-12).all()


def test_approximate_graph_recall_is_at_least_90_percent(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    features_pdf = to_pandas(prepare_features(spark, tables_dir), "id")
    graph_pdf = to_pandas(knn_graph_approx(spark, tables_dir), "id", "place")
    assert (
        len(graph_pdf) == 5 * len(features_pdf)
        and (graph_pdf.id != graph_pdf.neighbour_id).all()
    )
    for label, class_pdf in features_pdf.groupby("label"):
        vectors, neighbours_pdf = (
            np.stack(class_pdf.features),
            graph_pdf[graph_pdf.label == label],
        )
        assert neighbours_pdf.neighbour_id.isin(class_pdf.id).all()
        kth_distances = [
            np.partition(np.linalg.norm(vectors - vector, axis=1), 5)[5]
            for vector in vectors[::10]
        ]
        assert (
            neighbours_pdf.distance.to_numpy().reshape(-1, 5)[::10].T
            <= np.add(kth_distances, 1e-9)
        ).mean() >= 0.9
