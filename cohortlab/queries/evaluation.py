"""Evaluation queries over the holdout predictions logged by earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.scores import CONFUSION_CELLS
from cohortlab.operators import metrics
from cohortlab.operators.calibration import fit_sigmoids
from cohortlab.operators.curves import ScoreLevels, approximate_areas
from cohortlab.sources.tables import read_table


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for each run, including zero-count cells."""
    return metrics.confusion_matrix(
        metrics.confusion_by_run(_read_holdout_scores(spark, data_dir))
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and positive-class precision, recall and F1 for each run. Undefined metrics are 0."""
    return metrics.with_holdout_metrics(
        metrics.confusion_by_run(_read_holdout_scores(spark, data_dir))
    ).drop(*CONFUSION_CELLS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve for each run, dropping redundant points."""
    return ScoreLevels.of(_read_holdout_scores(spark, data_dir)).roc_curve()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC for each run."""
    return (
        ScoreLevels.of(_read_holdout_scores(spark, data_dir))
        .areas()
        .drop("avg_precision")
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall at every threshold for each run."""
    return ScoreLevels.of(_read_holdout_scores(spark, data_dir)).pr_curve()


def svm_threshold_choice(
    spark: SparkSession, data_dir: str, min_recall: float = 0.9
) -> DataFrame:
    """Return each run's highest-precision decision threshold with a recall of at least ``min_recall``."""
    return ScoreLevels.of(_read_holdout_scores(spark, data_dir)).best_thresholds(
        min_recall
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact, uninterpolated average precision for each run."""
    n_cases = (F.col("n_positive") + F.col("n_negative")).alias("n_cases")
    return (
        ScoreLevels.of(_read_holdout_scores(spark, data_dir))
        .areas()
        .select("run_id", n_cases, "n_positive", "avg_precision")
    )


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and average precision over all cases of each model family, to within 1%."""
    return approximate_areas(
        _read_holdout_scores(spark, data_dir),
        read_table(spark, data_dir, "experiment_runs"),
        "model_name",
    )


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid that maps margins to probabilities (Platt scaling) for each run with margins."""
    return fit_sigmoids(_read_holdout_scores(spark, data_dir))


def model_format_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model families on raw versus factor data across all logged runs."""
    return metrics.compare_models_and_formats(
        read_table(spark, data_dir, "experiment_runs"),
        _read_holdout_scores(spark, data_dir),
    )
