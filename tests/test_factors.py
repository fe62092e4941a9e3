"""Tests for fuzzy c-means clustering of features and rows, factor scores and k-means."""

import numpy as np
import pytest
from cohortlab.queries import factors as queries
from cohortlab.queries.preparation import prepare_features
from cohortlab.sources.tables import read_table
from tests.helpers import read_csv, to_pandas


def _run_reference_iteration(points, memberships, fuzzifier=2):
    """Return the memberships and objective after one standard fuzzy c-means iteration on explicit coordinates."""
    centroids = np.stack(
        [
            np.average(points, axis=0, weights=weights**fuzzifier)
            for weights in memberships.T
        ]
    )
    distances = (
        np.stack(
            [np.linalg.norm(points - centroid, axis=1) for centroid in centroids],
            axis=1,
        )
        + 1e-30
    )
    updated_memberships = 1 / (
        (distances[:, :, None] / distances[:, None, :]) ** (2 / (fuzzifier - 1))
    ).sum(axis=2)
    return updated_memberships, (updated_memberships**fuzzifier * distances**2).sum()


@pytest.fixture(scope="module")
def numeric_values(spark, odd_tables):
    return np.stack(
        to_pandas(queries.factor_inputs(spark, odd_tables), "id").numeric_values
    )


def test_feature_memberships_have_converged(spark, odd_tables, numeric_values):
    rows = to_pandas(queries.fcm_features(spark, odd_tables))
    memberships = rows.membership.to_numpy().reshape(-1, 5)
    np.testing.assert_allclose(
        _run_reference_iteration(numeric_values.T, memberships)[0],
        memberships,
        atol=1e-3,
    )
    np.testing.assert_allclose(rows.groupby("cluster_no").loading.sum(), 1)


def test_factor_scores_are_written_with_model_specific_columns(
    spark, small_tables, output
):
    scores = to_pandas(queries.factor_scores(spark, small_tables, output.path), "id")
    for model_id, rows in scores.groupby("model_id"):
        written_scores = read_csv(
            output.entry(f"factors_by_model.csv/model_id={model_id}")
        ).sort_values("id")
        np.testing.assert_allclose(
            written_scores.filter(like="Factor_"), np.stack(rows.factors)
        )


def test_respondent_memberships_have_converged(
    spark, odd_tables, numeric_values, output
):
    rows = to_pandas(queries.fcm_respondents(spark, odd_tables, output.path), "id")
    memberships = np.stack(rows.memberships)
    updated_memberships, objective = _run_reference_iteration(
        numeric_values, memberships
    )
    np.testing.assert_allclose(updated_memberships, memberships, atol=1e-4)
    assert (
        list(rows.cluster_no) == list(memberships.argmax(axis=1) + 1)
        and rows.cluster_no.nunique() == 3
    )
    assert read_csv(output.entry("fuzzy_centres.csv")).objective[0] == pytest.approx(
        objective, rel=1e-6
    )


def test_kmeans_assigns_each_row_to_nearest_centroid(spark, odd_tables, output):
    rows = to_pandas(queries.kmeans_respondents(spark, odd_tables, output.path), "id")
    vectors = np.stack(to_pandas(prepare_features(spark, odd_tables), "id").features)
    centroids = np.stack(
        [vectors[rows.cluster_no == cluster_no].mean(axis=0) for cluster_no in (1, 2)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert list(rows.cluster_no) == list(distances.argmin(axis=1) + 1)
    np.testing.assert_allclose(rows.distance, distances.min(axis=1))
    np.testing.assert_allclose(
        read_csv(output.entry("kmeans_centres.csv")).centre,
        centroids.ravel(),
        atol=1e-9,
    )
