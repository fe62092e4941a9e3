"""Cleaning, encoding and profiling queries for the screenings and intake forms tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.text import label_status, parse_binary
from cohortlab.operators import cleaning, profiling
from cohortlab.operators.preparation import EncodedTable, FeatureEncoder
from cohortlab.questionnaire import (
    ANSWER_MEANS,
    ANSWERS,
    CATEGORICAL_FEATURES,
    FEATURES,
    FLAG_FEATURES,
    KNOWN_COLUMNS,
    NUMERIC_FEATURES,
)
from cohortlab.sources.tables import read_table

TOP_VALUES = 20


def encoded_screenings(spark: SparkSession, data_dir: str) -> EncodedTable:
    """Encode the screenings table as feature vectors for the sampling, neighbour and model queries."""
    return EncodedTable.fit(read_table(spark, data_dir, "screenings"), FEATURES)


def _read_data_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_data_rows(read_table(spark, data_dir, "screenings"))


def _read_distinct_forms(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...]
) -> DataFrame:
    return (
        read_table(spark, data_dir, "intake_forms")
        .select("submission_id", *columns)
        .distinct()
    )


def clean_screening_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop header rows and rows with a null label, and return the known columns unchanged."""
    return _read_data_rows(spark, data_dir).select("id", *KNOWN_COLUMNS)


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's label as 0 or 1, with a status giving the reason for any null label."""
    screenings_df = read_table(spark, data_dir, "screenings")
    cleaning.count_labels(screenings_df)
    return cleaning.with_label(screenings_df).select(
        "id", "label", label_status().alias("status")
    )


def infer_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each feature is numeric or categorical. Any non-numeric value makes it categorical."""
    return profiling.infer_column_types(
        _read_data_rows(spark, data_dir), FEATURES
    ).withColumnRenamed("column_name", "feature")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each intake form's numeric columns to numbers, using null for unparseable values."""
    return cleaning.coerce_numeric(
        _read_distinct_forms(spark, data_dir, NUMERIC_FEATURES), NUMERIC_FEATURES
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical columns and list the names of each row's active indicators."""
    screenings_df = _read_data_rows(spark, data_dir)
    indicators = (
        FeatureEncoder.fit_indicators(screenings_df, CATEGORICAL_FEATURES)
        .vector()
        .cast("array<int>")
    )
    active_names = F.array_compact(
        F.array(*(F.concat(F.lit(f"{name}_"), name) for name in CATEGORICAL_FEATURES))
    )
    return screenings_df.select(
        "id", indicators.alias("indicators"), active_names.alias("active_names")
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each numeric column with the column's mode."""
    screenings_df = _read_data_rows(spark, data_dir)
    encoder = FeatureEncoder.fit_numbers(screenings_df, NUMERIC_FEATURES)
    encoded_df = screenings_df.select(
        "id", encoder.vector(), encoder.n_imputed().alias("n_imputed")
    )
    imputed_columns = [
        F.col("features")[index].alias(name) for index, name in enumerate(encoder.names)
    ]
    return encoded_df.select("id", *imputed_columns, "n_imputed")


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, source column, category and fill value for each feature vector index."""
    return FeatureEncoder.fit(_read_data_rows(spark, data_dir), FEATURES).dictionary(
        spark
    )


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense, unscaled feature vectors with labels. Feature names are in the ``features`` column metadata."""
    vector = encoded_screenings(spark, data_dir).preparation.vector()
    return cleaning.filter_labelled_rows(_read_data_rows(spark, data_dir)).select(
        "id", vector, "label"
    )


def prepare_new_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode intake forms with the encoder fitted on screenings, so models trained on that table can score them."""
    encoder = FeatureEncoder.fit(_read_data_rows(spark, data_dir), FEATURES)
    return _read_distinct_forms(spark, data_dir, FEATURES).select(
        "submission_id",
        encoder.vector(),
        encoder.n_imputed().alias("n_imputed"),
        encoder.n_unseen().alias("n_unseen"),
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent raw values of each known column in the intake forms."""
    unpivoted_df = profiling.unpivot_columns(
        _read_distinct_forms(spark, data_dir, KNOWN_COLUMNS), KNOWN_COLUMNS
    )
    top_values_df = profiling.top_values(
        profiling.count_values(unpivoted_df), TOP_VALUES
    )
    return top_values_df.select("column_name", "place", "val", "n_rows")


def indicator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's 20 most frequent one-hot indicators, to help spot rare or spurious categories."""
    counts_df = profiling.count_values(
        profiling.unpivot_columns(_read_data_rows(spark, data_dir), FEATURES)
    )
    top_indicators_df = profiling.top_indicators(counts_df, TOP_VALUES).select(
        "column_name", "place", "val", "n_rows"
    )
    return top_indicators_df.withColumnsRenamed(
        {"column_name": "feature", "val": "indicator_name"}
    )


def out_of_domain_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return binary feature values that are not exactly 0 or 1, with context columns to help correct them."""
    unpivoted_df = profiling.unpivot_columns(
        _read_data_rows(spark, data_dir),
        FLAG_FEATURES,
        keep=["id", "screening_score", "age"],
    )
    invalid_df = unpivoted_df.filter(profiling.is_out_of_domain("val", ("0", "1")))
    return invalid_df.select("id", "column_name", "val", "screening_score", "age")


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each answer, grouped by the raw ``is_autistic`` value."""
    return profiling.group_means(
        _read_data_rows(spark, data_dir), ["is_autistic"], ANSWER_MEANS
    )


def group_means_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per question, with the mean answer pivoted by prior diagnosis."""
    means_df = profiling.pivot_group_means(
        _read_data_rows(spark, data_dir), parse_binary("is_autistic"), (0, 1), ANSWERS
    )
    return means_df.withColumnRenamed("column_name", "question")


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality (one-hot width) of each intake form feature, per site and overall."""
    estimates_df = profiling.approximate_cardinalities(
        read_table(spark, data_dir, "intake_forms"), "site_code", FEATURES
    )
    level = F.when(F.col("overall"), "all").otherwise("site")
    return estimates_df.select(
        level.alias("level"),
        "site_code",
        F.col("column_name").alias("feature"),
        "n_distinct",
    )
