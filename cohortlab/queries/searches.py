"""Reports on the hyperparameter searches logged by previous runs."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.naming import dataset_tag, results_file
from cohortlab.functions.scores import CONFUSION_CELLS
from cohortlab.operators import search_analysis as analysis
from cohortlab.operators.run_log import SUMMARY_LOG, RunLog
from cohortlab.runtime import materialize
from cohortlab.runtime import materialize
from cohortlab.sources.sinks import OutputFolder
from cohortlab.sources.tables import read_table

_LOG_TABLES = ("experiment_runs", "search_configs", "fold_scores", "holdout_scores")


def _load_config_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.aggregate_config_scores(read_table(spark, data_dir, "fold_scores"))


def _read_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_configs")


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_runs")


def dataset_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's filename-safe dataset tag and results file name."""
    return _read_runs(spark, data_dir).select(
        "run_id", dataset_tag().alias("tag"), results_file().alias("results_file")
    )


def top_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five configurations per run. The top-ranked configuration is the one to refit."""
    top_df = analysis.with_params_text(
        analysis.select_best_configs(_load_config_scores(spark, data_dir), 5),
        _read_configs(spark, data_dir),
    )
    return top_df.select(
        "run_id", "place", "config_no", "params", "mean_val", "std_val"
    )


def search_missing_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing or failed fits needed to resume incomplete searches."""
    fold_scores_df = read_table(spark, data_dir, "fold_scores")
    return analysis.find_missing_fits(
        _read_runs(spark, data_dir), _read_configs(spark, data_dir), fold_scores_df
    )


def cv_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, variance and standard deviation of fold precision and recall for each run's best config."""
    return analysis.summarize_fold_scores(
        analysis.select_best_configs(_load_config_scores(spark, data_dir))
    )


def grid_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cross-validated precision across each run's configurations, with exact quartiles."""
    return analysis.summarize_grid_scores(
        materialize(_load_config_scores(spark, data_dir).select("run_id", "mean_val"))
    )


def param_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's cross-validated precision by hyperparameter value."""
    return analysis.summarize_param_effects(
        _load_config_scores(spark, data_dir), _read_configs(spark, data_dir)
    )


def best_fold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fold scores of each run's best configuration, with a stability rating based on their variation."""
    return analysis.assess_fold_stability(
        analysis.select_best_configs(_load_config_scores(spark, data_dir))
    )


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's best configuration for overfitting by comparing its training and validation scores."""
    return analysis.assess_overfitting(
        analysis.select_best_configs(_load_config_scores(spark, data_dir))
    )


def search_results_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per configuration with per-fold score columns and run metadata, and write the result to CSV."""
    results_df = analysis.build_search_results(
        _load_config_scores(spark, data_dir), _read_configs(spark, data_dir)
    )
    train_score_columns = [
        "std_train_score",
        *(f"split{fold}_train_score" for fold in range(analysis.FULL_FOLDS)),
    ]
    runs_df = _read_runs(spark, data_dir).select(
        "run_id", "model_name", "dataset_path", "n_features", "train_samples"
    )
    export_df = materialize(
        results_df.drop(*train_score_columns).join(runs_df, "run_id", "left")
    )
    OutputFolder.given_or_new(spark, output_dir).write_csv(
        "search_results.csv", export_df
    )
    return export_df


def run_summary_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one summary row per completed run and append the summaries to the shared log."""
    run_log = RunLog(*(read_table(spark, data_dir, name) for name in _LOG_TABLES))
    OutputFolder.given_or_new(spark, output_dir).append_csv(
        SUMMARY_LOG, run_log.log_rows()
    )
    detail_columns = (
        "config_no",
        "dataset_path",
        "dataset_tag",
        "dataset_format",
        "train_precision_mean",
        *CONFUSION_CELLS,
    )
    return run_log.summary.drop(*detail_columns)
