"""Exact stratified train/test splits and cross-validation folds.

Rows need a unique ``id`` and a ``label`` of 0 or 1. With ``group_cols``, each group is treated as a
separate dataset. Results depend only on the ids and the seed, never on partitioning or row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.errors import DataError
from cohortlab.functions.draws import DEFAULT_SEED, md5_sort_key
from cohortlab.operators.windows import BUCKETS_PER_TASK, with_running_sums
from cohortlab.runtime import broadcast_if_small, task_count


def count_rows_per_class(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``n_negative`` and ``n_positive`` for each group."""
    y = F.col("label")
    return df.groupBy(*group_cols).agg(
        F.count_if(y == 0).alias("n_negative"), F.count_if(y == 1).alias("n_positive")
    )


def allocate_class_quotas(class_counts: DataFrame, train_percent: Column) -> DataFrame:
    """Expand class counts into one row per class with ``label``, ``n_class``, ``n_train`` and ``n_train_other``.

    Each class gets its proportional share of the training rows, rounded down. Any remaining row goes to the
    class with the largest remainder, or to class 0 on a tie; for two classes this equals rounding half up.
    """
    # Use decimals because the product of two row counts can overflow 64 bits on large tables.
    n_negative = F.col("n_negative").cast("decimal(18, 0)")
    n_rows = n_negative + F.col("n_positive")
    train_size = F.call_function("div", n_rows * train_percent, F.lit(100))
    negative_quota = F.call_function(
        "div", 2 * n_negative * train_size + n_rows, F.greatest(2 * n_rows, F.lit(1))
    )
    quotas = (negative_quota, train_size - negative_quota)
    class_structs = [
        F.struct(
            F.lit(label).alias("label"),
            F.col(count_col).alias("n_class"),
            quotas[label].alias("n_train"),
            quotas[1 - label].alias("n_train_other"),
        )
        for label, count_col in enumerate(("n_negative", "n_positive"))
    ]
    return class_counts.select("*", F.inline(F.array(*class_structs)))


def plan_split_sizes(df: DataFrame, train_percents: Sequence[int]) -> DataFrame:
    """Compute ``n_rows`` per training percentage, ``split`` and class.

    ``n_synthetic`` is the number of synthetic rows needed to balance the training set.
    """
    class_counts = count_rows_per_class(df).withColumn(
        "train_percent", F.explode(F.lit(list(train_percents)))
    )
    quotas = allocate_class_quotas(class_counts, F.col("train_percent")).filter(
        F.col("n_class") > 0
    )
    is_train = F.col("split") == "train"
    n_train = F.col("n_train")
    return quotas.withColumn("split", F.explode(F.lit(["train", "test"]))).select(
        "train_percent",
        "split",
        "label",
        F.when(is_train, n_train).otherwise(F.col("n_class") - n_train).alias("n_rows"),
        F.when(is_train, F.greatest(n_train, "n_train_other") - n_train)
        .otherwise(0)
        .alias("n_synthetic"),
    )


def with_random_class_rank(
    df: DataFrame,
    purpose: str,
    group_cols: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``class_rank``, the row's 0-based rank in a seeded random ordering of its class.

    Each class is split into range buckets that are ranked in parallel rather than by a single task.
    """
    n_buckets = BUCKETS_PER_TASK * task_count(df.sparkSession)
    # The MD5 sort key does not compress, so recompute it after the shuffle instead of shuffling it.
    sort_key = md5_sort_key(seed, purpose, "id")
    hash_fraction = F.conv(F.substring(sort_key, 1, 6), 16, 10).cast("int") / 16**6
    bucketed = df.withColumn("bucket", F.floor(hash_fraction * n_buckets))
    ranked = with_running_sums(
        bucketed, [*group_cols, "label"], [sort_key, "id"], {"position": F.lit(1)}
    )
    return ranked.select(*df.columns, (F.col("position") - 1).alias("class_rank"))


def stratified_split(
    df: DataFrame,
    train_percent: int,
    group_cols: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) and the ``class_rank`` used to assign it.

    Training rows have the lowest ranks in their class, so :func:`fold_number` applies without re-ranking.
    """
    if not 0 < train_percent < 100:
        raise ValueError("The training share must lie between 0 and 100 percent.")
    join_keys = [*group_cols, "label"]
    quotas = allocate_class_quotas(
        count_rows_per_class(df, group_cols), F.lit(train_percent)
    )
    quotas = broadcast_if_small(quotas.select(*join_keys, "n_class", "n_train"))
    if singleton_class := quotas.filter(F.col("n_class") == 1).first():
        raise DataError(
            f"Class {singleton_class.label} has a single row, which is too few to split."
        )
    split = F.when(F.col("class_rank") < F.col("n_train"), "train").otherwise("test")
    ranked = with_random_class_rank(df, "split", group_cols, seed)
    return ranked.join(quotas, join_keys).select(*ranked.columns, split.alias("split"))


def fold_number(n_folds: int) -> Column:
    """Compute a row's fold from its ``label`` and ``class_rank``.

    The two classes are assigned round-robin in opposite orders, so fold sizes differ by at most 1,
    both per class and overall.
    """
    fold_index = (F.col("class_rank") % n_folds).cast("int")
    return F.when(F.col("label") == 0, fold_index).otherwise(n_folds - 1 - fold_index)
