"""Tests for ROC and precision-recall curves, approximate AUCs, calibration and the underlying distributed sums."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cohortlab.operators.curves import ScoreLevels, approximate_areas
from cohortlab.operators.windows import with_quantile_buckets
from cohortlab.queries.evaluation import platt_calibration, ranking_metrics_approx
from cohortlab.runtime import create_local_df
from tests.helpers import pairwise_auc, run_sql, to_pandas, collect_sorted_tuples


def _create_cases_df(spark, *runs, value_column="score"):
    rows = [
        (run_id, case_id, int(label), value)
        for run_id, (labels, values) in enumerate(runs)
        for case_id, (label, value) in enumerate(zip(labels, values, strict=True))
    ]
    return create_local_df(
        spark,
        rows,
        f"run_id bigint, case_id bigint, true_label int, {value_column} double",
    )


def _expected_counts_and_aucs(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    aucs = pairwise_auc(labels, scores), np.mean(
        [labels[scores >= score].mean() for score in scores[labels == 1]]
    )
    return (
        labels.sum(),
        (labels == 0).sum(),
        *(pytest.approx(auc, rel=0.01) for auc in aucs),
    )


def test_tied_scores_get_half_credit_and_share_a_threshold(spark):
    cases_df = _create_cases_df(
        spark, ([1, 1, 0, 1, 0, 0, 1, 0], [0.9, 0.8, 0.8, 0.6, 0.5, 0.3, 0.3, 0.1])
    )
    assert collect_sorted_tuples(ScoreLevels.of(cases_df.union(cases_df)).areas()) == [
        (0, 4, 4, 0.75, pytest.approx(0.747024, abs=1e-6))
    ]


def test_roc_curve_drops_collinear_points_across_buckets(spark):
    scores = np.linspace(1, 0, 300)
    curve = to_pandas(
        ScoreLevels.of(
            _create_cases_df(spark, (np.arange(300) < 100, scores))
        ).roc_curve(),
        "point_no",
    )
    assert curve[["point_no", "tp", "fp"]].values.tolist() == [
        [0, 0, 0],
        [1, 1, 0],
        [2, 100, 0],
        [3, 100, 200],
    ]


def test_quantile_buckets_stay_balanced_for_narrow_score_range(spark):
    scores_df = spark.range(50_000).select((0.5 + F.col("id") * 1e-13).alias("score"))
    bucket_sizes = to_pandas(
        with_quantile_buckets(scores_df, "score").groupBy("bucket").count()
    )["count"]
    assert bucket_sizes.max() < 50_000 / 16


@pytest.mark.parametrize("spread", [1.0, 1e-6])
def test_approximate_aucs_are_within_tolerance_even_if_all_scores_share_a_bin(
    spark, spread
):
    rng = np.random.default_rng(0)
    signal = rng.random(3000)
    labels = (rng.random(3000) < signal**4).astype(int)
    scores = 0.3 + spread * 0.7 * signal
    pools_df = create_local_df(
        spark,
        [(0, "both"), (1, "both"), (2, "one label")],
        "run_id bigint, pool string",
    )
    cases_df = _create_cases_df(
        spark,
        (labels[:900], scores[:900]),
        (labels[900:], scores[900:]),
        ([1], [0.5]),
        ([0, 1], [0, 1]),
    )
    assert collect_sorted_tuples(approximate_areas(cases_df, pools_df, "pool")) == [
        ("both", *_expected_counts_and_aucs(labels, scores))
    ]


def test_ranking_metrics_per_model_family_are_within_one_percent(spark, odd_tables):
    cases_sql = """SELECT DISTINCT run_id, case_id, model_name, true_label, score
        FROM holdout_scores JOIN experiment_runs USING (run_id) WHERE true_label IN (0, 1) AND score BETWEEN 0 AND 1"""
    expected = []
    for model_name, cases in (
        run_sql(cases_sql, odd_tables).to_pandas().groupby("model_name")
    ):
        expected.append(
            (model_name, *_expected_counts_and_aucs(cases.true_label, cases.score))
        )
    assert collect_sorted_tuples(ranking_metrics_approx(spark, odd_tables)) == expected


def _assert_minimizes_log_loss(fit, labels, margins):
    labels = np.asarray(labels)
    margins = np.asarray(margins)
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    logits = fit.slope * margins + fit.intercept
    residuals = targets - np.exp(-np.logaddexp(0, logits))
    assert (fit.n_positive, fit.n_negative) == (n_positive, n_negative)
    assert (
        abs(residuals.mean()) < 1e-8
        and abs(np.mean(residuals * (margins - margins.mean()) / margins.std())) < 1e-8
    )
    assert fit.log_loss == pytest.approx(
        np.mean(np.logaddexp(0, logits) - (1 - targets) * logits)
    )


def test_platt_calibration_fits_every_run_with_varying_labels_and_margins(
    spark, odd_tables
):
    cases_sql = "SELECT DISTINCT * FROM holdout_scores WHERE true_label IN (0, 1) AND isfinite(margin)"
    cases_by_run = dict(
        iter(run_sql(cases_sql, odd_tables).to_pandas().groupby("run_id"))
    )
    fits = to_pandas(platt_calibration(spark, odd_tables), "run_id")
    eligible_run_ids = [
        run_id
        for run_id, cases in cases_by_run.items()
        if cases[["true_label", "margin"]].nunique().min() > 1
    ]
    assert list(fits.run_id) == eligible_run_ids
    for fit in fits.itertuples():
        _assert_minimizes_log_loss(
            fit, cases_by_run[fit.run_id].true_label, cases_by_run[fit.run_id].margin
        )
