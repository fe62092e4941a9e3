"""Test hyperparameter search reports: threshold boundaries, summary statistics and exported files."""

import pytest

from cohortlab.operators import search_analysis as analysis
from cohortlab.queries.searches import run_summary_log, search_results_export
from cohortlab.runtime import create_local_df
from tests.helpers import read_csv, to_pandas


def _create_scores_df(spark, fits):
    """Aggregate configuration scores from (run_id, config_no, fold, train_precision, val_precision) tuples."""
    schema = "run_id bigint, config_no int, fold int, train_precision double, val_precision double, val_recall double"
    return analysis.aggregate_config_scores(
        create_local_df(spark, [(*fit, None) for fit in fits], schema)
    )


def test_fold_variation_at_threshold_falls_in_lower_band(spark):
    fold_scores = [
        (0.48, 0.52),
        (0.475, 0.525),
        (0.45, 0.55),
        (0.425, 0.575),
        (0.0, 0.0),
    ]
    fits = [
        (run_id, 0, fold, None, score)
        for run_id, scores in enumerate(fold_scores)
        for fold, score in enumerate(scores)
    ]
    bands = to_pandas(
        analysis.assess_fold_stability(
            analysis.select_best_configs(_create_scores_df(spark, fits))
        ),
        "run_id",
    ).band
    assert list(bands) == ["excellent", "good", "moderate", "low", "low"]


def test_train_validation_gap_at_threshold_is_not_flagged(spark):
    fits = [
        (run_id, 0, 0, train_score, 0.75)
        for run_id, train_score in enumerate([0.74, 0.75, 0.8, 0.81, None])
    ]
    verdicts = to_pandas(
        analysis.assess_overfitting(
            analysis.select_best_configs(_create_scores_df(spark, fits))
        ),
        "run_id",
    ).verdict
    assert list(verdicts) == ["unusual", "fine", "fine", "overfit", None]


def test_grid_summary_uses_interpolated_quartiles_and_sample_stddev(spark):
    fits = [
        (0, config_no, 0, None, score)
        for config_no, score in enumerate([0.8, 0.1, None, 0.4, 0.2])
    ]
    summary = analysis.summarize_grid_scores(_create_scores_df(spark, fits)).first()
    assert (summary.n_configs, summary.n_failed) == (5, 1)
    score_stats = [
        summary.score_std,
        summary.score_q1,
        summary.score_median,
        summary.score_q3,
    ]
    assert score_stats == pytest.approx([0.3095696, 0.175, 0.3, 0.5])


def test_export_overwrites_previous_output(spark, small_tables, output):
    for _ in range(2):
        exported_df = search_results_export(spark, small_tables, output.path)
    written_pdf = read_csv(output.entry("search_results.csv"))
    assert (
        list(written_pdf.columns) == exported_df.columns
        and len(written_pdf) == exported_df.count()
    )
