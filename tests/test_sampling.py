"""Test stratified splits, stratified k-fold assignment and SMOTE oversampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.errors import DataError
from cohortlab.operators.oversampling import oversample
from cohortlab.operators.splitting import (
    allocate_class_quotas,
    fold_number,
    with_random_class_rank,
    stratified_split,
)
from cohortlab.queries.preparation import prepare_features
from cohortlab.queries.sampling import resampled_folds, smote_oversample
from cohortlab.runtime import create_local_df
from tests.helpers import to_pandas, collect_sorted_tuples, create_vectors_df


def _create_labelled_vectors_df(spark, n_negative, n_positive):
    vectors = np.random.default_rng(0).normal(size=(n_negative + n_positive, 3))
    return create_vectors_df(spark, vectors, [0] * n_negative + [1] * n_positive)


def test_class_quotas_use_largest_remainder_method(spark):
    sizes = [
        (n_negative, n_positive)
        for n_negative in range(30)
        for n_positive in range(1, 30)
    ]
    sizes.append((700_000_000_001, 300_000_000_002))
    sizes_df = create_local_df(spark, sizes, "n_negative bigint, n_positive bigint")
    for row in allocate_class_quotas(sizes_df, F.lit(75)).collect():
        n_rows = row.n_negative + row.n_positive
        train_size = n_rows * 75 // 100
        (negative_quota, negative_remainder), (positive_quota, positive_remainder) = (
            divmod(size * train_size, n_rows) for size in row[:2]
        )
        quotas = [negative_quota, positive_quota]
        quotas[positive_remainder > negative_remainder] += (
            train_size - negative_quota - positive_quota
        )
        assert (row.n_train, row.n_train_other) == (
            quotas[row.label],
            quotas[1 - row.label],
        )


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = _create_labelled_vectors_df(spark, 70, 30)
    split = collect_sorted_tuples(stratified_split(df, 75).select("id", "split"))
    assert split == collect_sorted_tuples(
        stratified_split(df.orderBy(F.desc("id")).repartition(3), 75).select(
            "id", "split"
        )
    )
    assert split != collect_sorted_tuples(
        stratified_split(df, 75, seed=1).select("id", "split")
    )


def test_split_rejects_single_row_class(spark):
    with pytest.raises(DataError, match="Class 1 has a single row"):
        stratified_split(_create_labelled_vectors_df(spark, 9, 1), 75)


def test_fold_sizes_differ_by_at_most_one_per_dataset(spark):
    sizes = [
        (n_negative, n_positive)
        for n_negative in range(5, 11)
        for n_positive in range(5, 11)
    ]
    rows = [
        (site, row_id, int(row_id >= class_sizes[0]))
        for site, class_sizes in enumerate(sizes)
        for row_id in range(sum(class_sizes))
    ]
    ranked_df = with_random_class_rank(
        create_local_df(spark, rows, "site int, id bigint, label int"), "fold", ["site"]
    )
    folds_pdf = to_pandas(ranked_df.withColumn("fold", fold_number(5)))
    for keys in (["site"], ["site", "label"]):
        counts = folds_pdf.groupby([*keys, "fold"]).size().unstack(fill_value=0)
        assert (
            list(counts.columns) == [0, 1, 2, 3, 4]
            and np.ptp(counts.to_numpy(), axis=1).max() <= 1
        )


def _assert_balanced_by_interpolation(pdf):
    assert (pdf.label == 0).sum() == (pdf.label == 1).sum()
    synthetic_pdf = pdf[pdf.synthetic]
    minority_features = (
        pdf[~pdf.synthetic & (pdf.label == synthetic_pdf.label.iloc[0])]
        .set_index("base_id")
        .features
    )
    vectors = np.stack(minority_features)
    assert (
        synthetic_pdf.gap.between(0, 1, inclusive="left").all()
        and (synthetic_pdf.base_id != synthetic_pdf.neighbour_id).all()
    )
    for row in synthetic_pdf.itertuples():
        base = minority_features[row.base_id]
        neighbour = minority_features[int(row.neighbour_id)]
        np.testing.assert_allclose(
            row.features, base + row.gap * (neighbour - base), atol=1e-12
        )
        assert (
            np.linalg.norm(neighbour - base)
            <= np.sort(np.linalg.norm(vectors - base, axis=1))[5] + 1e-12
        )


def test_synthetic_rows_interpolate_between_nearest_minority_neighbours(
    spark, odd_tables
):
    oversampled_pdf = to_pandas(smote_oversample(spark, odd_tables), "base_id")
    _assert_balanced_by_interpolation(oversampled_pdf)
    original_pdf = oversampled_pdf[~oversampled_pdf.synthetic]
    encoded_pdf = to_pandas(prepare_features(spark, odd_tables), "id")
    assert (
        list(original_pdf.base_id) == list(encoded_pdf.id)
        and original_pdf.gap.isna().all()
    )
    np.testing.assert_array_equal(
        np.stack(original_pdf.features), np.stack(encoded_pdf.features)
    )


def test_validation_rows_are_excluded_from_oversampling(spark, odd_tables):
    resampled_pdf = to_pandas(resampled_folds(spark, odd_tables))
    validation_pdf = resampled_pdf[resampled_pdf.side == "validation"]
    assert validation_pdf.base_id.is_unique and not validation_pdf.synthetic.any()
    assert sorted(resampled_pdf.fold.unique()) == [0, 1, 2]
    for _, fold_pdf in resampled_pdf.groupby("fold"):
        assert sorted(fold_pdf[~fold_pdf.synthetic].base_id) == sorted(
            validation_pdf.base_id
        )
        _assert_balanced_by_interpolation(fold_pdf[fold_pdf.side == "train"])


def test_sampling_is_uniform_under_extreme_class_imbalance(spark, nothing_is_small):
    oversampled_pdf = to_pandas(oversample(_create_labelled_vectors_df(spark, 6, 6006)))
    _assert_balanced_by_interpolation(oversampled_pdf)
    synthetic_pdf = oversampled_pdf[oversampled_pdf.synthetic]
    pair_counts = synthetic_pdf.groupby(["base_id", "neighbour_id"]).size()
    assert len(pair_counts) == 30 and pair_counts.between(140, 260).all()
    assert (
        oversampled_pdf.id.is_unique
        and synthetic_pdf.gap.is_unique
        and synthetic_pdf.gap.mean() == pytest.approx(0.5, abs=0.02)
    )


def test_duplicate_vectors_are_neighbours_regardless_of_partitioning(spark):
    df = create_vectors_df(spark, np.c_[np.arange(100) % 3], np.arange(100) < 30)
    _assert_balanced_by_interpolation(to_pandas(oversample(df)))
    assert collect_sorted_tuples(oversample(df)) == collect_sorted_tuples(
        oversample(df.repartition(5))
    )


def test_oversample_skips_balanced_classes_and_rejects_too_few_minority_rows(spark):
    assert oversample(_create_labelled_vectors_df(spark, 3, 3)).count() == 6
    with pytest.raises(DataError, match="needs at least 6"):
        oversample(_create_labelled_vectors_df(spark, 20, 5))
