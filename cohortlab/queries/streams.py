"""Streaming jobs that process all available input and stop. Rerun with the same ``output_dir`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.sources.datasets import Dataset
from cohortlab.sources.sinks import OutputFolder
from cohortlab.sources.tables import read_table, stream_table
from cohortlab.streaming.forms import (
    DailyAnswerMeans,
    FormIngest,
    NeighbourScoring,
    ScreeningUpsert,
)
from cohortlab.streaming.runs import RunMonitor
from cohortlab.streaming.uploads import UploadIngest


def stream_form_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate intake forms, returning each with the status used to accept or quarantine it."""
    forms_stream = stream_table(spark, data_dir, "intake_forms")
    return FormIngest(
        forms_stream, OutputFolder.given_or_new(spark, output_dir)
    ).catch_up()


def stream_screening_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected forms into a copy of the screenings table and return the result."""
    forms_stream = stream_table(spark, data_dir, "intake_forms")
    screenings_df = read_table(spark, data_dir, "screenings")
    return ScreeningUpsert(
        forms_stream, OutputFolder.given_or_new(spark, output_dir), screenings_df
    ).catch_up()


def stream_answer_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean of each answer by day and prior diagnosis over all forms received."""
    forms_stream = stream_table(spark, data_dir, "intake_forms")
    return DailyAnswerMeans(
        forms_stream, OutputFolder.given_or_new(spark, output_dir)
    ).catch_up()


def stream_knn_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each intake form by the vote of its five nearest neighbours among the labelled screenings."""
    forms_stream = stream_table(spark, data_dir, "intake_forms")
    training_dataset = Dataset.screenings(spark, data_dir)
    return NeighbourScoring(
        forms_stream, OutputFolder.given_or_new(spark, output_dir), training_dataset
    ).catch_up()


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV uploads and return a log of each file's layout and its accepted and dropped record counts."""
    files_stream = stream_table(spark, data_dir, "screening_files")
    return UploadIngest(
        files_stream, OutputFolder.given_or_new(spark, output_dir)
    ).catch_up()


def stream_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each run's daily and cumulative precision and recall over all holdout scores received."""
    scores_stream = stream_table(spark, data_dir, "holdout_scores")
    runs_df = read_table(spark, data_dir, "experiment_runs")
    return RunMonitor(
        scores_stream, OutputFolder.given_or_new(spark, output_dir), runs_df
    ).catch_up()
