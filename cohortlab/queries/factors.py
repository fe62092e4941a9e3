"""Factor extraction and clustering queries over the labelled rows of the screenings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.clustering import FuzzySettings, fuzzy_c_means, k_means
from cohortlab.operators.factors import FactorInputs, FactorSweep, FeatureGeometry
from cohortlab.plans.factor_table import apply_factor_models, build_factor_table
from cohortlab.queries.preparation import encoded_screenings
from cohortlab.questionnaire import FEATURES
from cohortlab.sources.datasets import Dataset
from cohortlab.sources.sinks import OutputFolder
from cohortlab.sources.tables import read_table


def _fit_factor_inputs(spark: SparkSession, data_dir: str) -> FactorInputs:
    return FactorInputs.fit(read_table(spark, data_dir, "screenings"), FEATURES)


def _compute_feature_geometry(spark: SparkSession, data_dir: str) -> FeatureGeometry:
    inputs = _fit_factor_inputs(spark, data_dir)
    return FeatureGeometry.measure(inputs.rows, inputs.numeric)


def factor_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor extraction inputs: imputed numeric columns and unencoded categorical columns."""
    inputs = _fit_factor_inputs(spark, data_dir)
    return inputs.rows.select(
        "id", F.col("features").alias("numeric_values"), inputs.categoricals(), "label"
    )


def feature_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise Euclidean distances between numeric features across all labelled respondents."""
    return _compute_feature_geometry(spark, data_dir).describe(spark)


def fcm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the numeric features into five fuzzy clusters and return their memberships and loadings."""
    return (
        _compute_feature_geometry(spark, data_dir)
        .cluster(5, FuzzySettings())
        .describe(spark)
    )


def fcm_elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering objective for each candidate factor count, and the count chosen by the elbow method."""
    return FactorSweep.fit(
        _fit_factor_inputs(spark, data_dir), FuzzySettings()
    ).describe(spark)


def factor_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the labelled rows with numeric features replaced by factor scores, and write them as CSV."""
    return build_factor_table(
        Dataset.screenings(spark, data_dir),
        OutputFolder.given_or_new(spark, output_dir),
    ).rows


def factor_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project the labelled rows onto each saved model's factors, and write one CSV per model."""
    memberships_df = read_table(spark, data_dir, "factor_memberships")
    output = OutputFolder.given_or_new(spark, output_dir)
    return apply_factor_models(
        Dataset.screenings(spark, data_dir),
        memberships_df,
        ("gender", "ethnicity", "jundice"),
        output,
    )


def fcm_respondents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each respondent's memberships in three fuzzy clusters, and write the centroids and objective."""
    inputs = _fit_factor_inputs(spark, data_dir)
    settings = FuzzySettings()
    clusters = fuzzy_c_means(inputs.rows, 3, settings)
    centroids_df = clusters.describe(spark, inputs.numeric)
    OutputFolder.given_or_new(spark, output_dir).write_csv(
        "fuzzy_centres.csv", centroids_df
    )
    return clusters.with_memberships(inputs.rows, settings).select(
        "id", "memberships", "cluster_no"
    )


def kmeans_respondents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each respondent's k-means cluster (k=2) with the label for comparison, and write the centroids."""
    encoded = encoded_screenings(spark, data_dir)
    clusters = k_means(encoded.labelled, 2)
    centroids_df = clusters.describe(spark, encoded.preparation.names)
    OutputFolder.given_or_new(spark, output_dir).write_csv(
        "kmeans_centres.csv", centroids_df
    )
    return clusters.with_nearest(encoded.labelled).drop("features")
