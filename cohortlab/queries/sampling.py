"""Train/test split, k-fold and oversampling queries for the labelled screenings."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.sparse import as_dense
from cohortlab.operators import splitting
from cohortlab.operators.cleaning import filter_labelled_rows
from cohortlab.operators.folds import Folds
from cohortlab.operators.oversampling import oversample
from cohortlab.operators.search_analysis import FAST_FOLDS, FULL_FOLDS
from cohortlab.queries.preparation import encoded_screenings
from cohortlab.runtime import materialize
from cohortlab.sources.tables import read_table

_OVERSAMPLED_COLUMNS = (
    "synthetic",
    "base_id",
    "neighbour_id",
    "gap",
    "features",
    "label",
)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled_rows(read_table(spark, data_dir, "screenings")).select(
        "id", "label"
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class train and test sizes for 70% and 75% splits, and the number of rows oversampling will add."""
    return splitting.plan_split_sizes(_read_labels(spark, data_dir), (70, 75))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split each class into 75% training and 25% test rows, with exact split sizes."""
    return splitting.stratified_split(_read_labels(spark, data_dir), 75).drop(
        "class_rank"
    )


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a stratified fold for the fast (3-fold) and full (5-fold) searches."""
    fold_columns = [
        splitting.fold_number(n_folds).alias(f"fold_{n_folds}")
        for n_folds in (FAST_FOLDS, FULL_FOLDS)
    ]
    return splitting.with_random_class_rank(
        _read_labels(spark, data_dir), "fold"
    ).select("id", "label", *fold_columns)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded rows plus enough synthetic minority rows (SMOTE) to balance the classes."""
    return as_dense(
        oversample(materialize(encoded_screenings(spark, data_dir).labelled))
    ).select(*_OVERSAMPLED_COLUMNS)


def resampled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three folds and oversample each training set, excluding its validation rows to avoid leakage."""
    folds = Folds.deal(
        encoded_screenings(spark, data_dir).labelled, FAST_FOLDS, refit=False
    )
    return as_dense(folds.resampled()).select("fold", "side", *_OVERSAMPLED_COLUMNS)
