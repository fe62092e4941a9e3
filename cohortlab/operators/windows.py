"""Window computations that stay parallel when group sizes are skewed."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.runtime import task_count

BUCKETS_PER_TASK = 4


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number as ``place``.

    Spark also applies the limit on the map side, so a skewed group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_quantile_buckets(df: DataFrame, input_col: str) -> DataFrame:
    """Add ``bucket``: ascending quantile ranges of a column, roughly equal in size even for skewed distributions."""
    n_buckets = BUCKETS_PER_TASK * task_count(df.sparkSession)
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    quantiles = df.approxQuantile(input_col, probabilities, 0.25 / n_buckets)
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=input_col, outputCol="bucket"
    ).transform(df)
    return bucketed.withColumn("bucket", F.col("bucket").cast("int"))


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running sum and a group total (``<name>_total``) for each entry in ``values``.

    The input needs a ``bucket`` column that is non-decreasing along ``order_by`` and has bounded cardinality.
    Buckets are summed in parallel; only a group's bucket subtotals are shuffled to a single partition.
    Keys must not be null.
    """
    keys = [*group_cols, "bucket"]
    bucket_window = Window.partitionBy(*group_cols).orderBy("bucket")
    preceding_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = df.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = subtotals.select(
        *keys,
        *(
            F.coalesce(F.sum(name).over(preceding_buckets), F.lit(0)).alias(
                f"{name}_before"
            )
            for name in values
        ),
        *(F.sum(name).over(all_buckets).alias(f"{name}_total") for name in values),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.col(f"{name}_before") + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    # The window sorts by these keys anyway, so a sort-merge join adds no cost and avoids a broadcast.
    joined = df.join(offsets.hint("merge"), keys)
    return joined.withColumns(running_sums).drop(*(f"{name}_before" for name in values))


def with_lag_and_lead(
    df: DataFrame, group_cols: Sequence[str], order_by: Column, value: Column
) -> DataFrame:
    """Add ``previous`` and ``next``, the lag and lead of a non-null ``value`` within each group.

    The input needs a ``bucket`` column as described in :func:`with_running_sums`.
    """
    keys = [*group_cols, "bucket"]
    bucket_window = Window.partitionBy(*group_cols).orderBy("bucket")
    endpoints = df.groupBy(*keys).agg(
        F.min_by(value, order_by).alias("first"),
        F.max_by(value, order_by).alias("last"),
    )
    boundary_values = endpoints.select(
        *keys,
        F.lag("last").over(bucket_window).alias("previous"),
        F.lead("first").over(bucket_window).alias("next"),
    )
    row_window = Window.partitionBy(*keys).orderBy(order_by)
    return df.join(boundary_values.hint("merge"), keys).withColumns(
        {
            "previous": F.coalesce(F.lag(value).over(row_window), "previous"),
            "next": F.coalesce(F.lead(value).over(row_window), "next"),
        }
    )
