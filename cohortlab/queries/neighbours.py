"""Nearest-neighbour search and kNN classification queries over the screenings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.scores import confusion_counts, holdout_metrics
from cohortlab.models.knn import KnnModel, completes_vote, majority, with_running_votes
from cohortlab.operators.cleaning import filter_labelled_rows
from cohortlab.operators.neighbours import NeighbourIndex, build_knn_graph, with_metrics
from cohortlab.operators.preparation import FeatureEncoder
from cohortlab.operators.splitting import stratified_split
from cohortlab.queries.preparation import encoded_screenings
from cohortlab.questionnaire import ANSWERS
from cohortlab.runtime import materialize
from cohortlab.sources.tables import read_table

N_NEIGHBOURS = 5
APPROXIMATION_TOLERANCE = 0.5


def _neighbours_of_unlabelled(
    spark: SparkSession, data_dir: str, k: int, *metrics: str
) -> DataFrame:
    encoded = encoded_screenings(spark, data_dir).stored()
    return NeighbourIndex.build(encoded.labelled, k).search(
        with_metrics(encoded.unlabelled, *metrics)
    )


def _predict_from_votes(
    votes_df: DataFrame, variant_col: str, score_col: str
) -> DataFrame:
    return votes_df.select(
        "id",
        variant_col,
        F.col(score_col).alias("score"),
        majority(score_col).alias("prediction"),
    )


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest labelled neighbours of each unlabelled row, by Euclidean and Manhattan distance."""
    neighbours_df = _neighbours_of_unlabelled(
        spark, data_dir, N_NEIGHBOURS, "euclidean", "manhattan"
    )
    return neighbours_df.select(
        "metric", F.col("id").alias("query_id"), "place", "neighbour_id", "distance"
    )


def knn_graph_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours of the same class per labelled row, pruning distant index cells."""
    labelled_df = encoded_screenings(spark, data_dir).stored().labelled
    edges_df = build_knn_graph(
        labelled_df, N_NEIGHBOURS, ["label"], APPROXIMATION_TOLERANCE
    )
    return edges_df.select("id", "place", "label", "neighbour_id", "distance")


def knn_classify_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify respondents without a valid label by an unweighted majority vote, for k=5 and k=10."""
    k_values = [N_NEIGHBOURS, 2 * N_NEIGHBOURS]
    votes_df = with_running_votes(
        _neighbours_of_unlabelled(spark, data_dir, max(k_values), "euclidean")
    )
    votes_df = votes_df.withColumn("n_neighbors", F.explode(F.lit(k_values))).filter(
        completes_vote(F.col("n_neighbors"))
    )
    return _predict_from_votes(votes_df, "n_neighbors", "uniform_share")


def knn_classify_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify respondents without a valid label by a distance-weighted vote, for Euclidean and Manhattan distance."""
    neighbours_df = _neighbours_of_unlabelled(
        spark, data_dir, N_NEIGHBOURS, "euclidean", "manhattan"
    )
    votes_df = with_running_votes(neighbours_df).filter(completes_vote(N_NEIGHBOURS))
    return _predict_from_votes(votes_df, "metric", "distance_share")


def knn_holdout_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a kNN baseline (k=5) on a 25% holdout set, using only the answers and screening score.

    No tuning or oversampling is applied, so other tools can reproduce the counts exactly.
    """
    labelled_df = filter_labelled_rows(read_table(spark, data_dir, "screenings"))
    encoder = FeatureEncoder.fit_numbers(labelled_df, (*ANSWERS, "screening_score"))
    split_df = materialize(
        stratified_split(labelled_df.select("id", encoder.vector(), "label"), 75)
    )
    train_df, test_df = (
        split_df.filter(F.col("split") == split_name).select("id", "features", "label")
        for split_name in ("train", "test")
    )
    predictions_df = KnnModel(NeighbourIndex.build(train_df, N_NEIGHBOURS)).transform(
        test_df
    )
    return predictions_df.agg(*confusion_counts("label", "prediction")).withColumns(
        holdout_metrics()
    )
