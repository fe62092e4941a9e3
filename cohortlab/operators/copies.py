"""Deduplication of feature vectors.

A questionnaire has a limited number of possible answers, so larger tables have a higher proportion of
duplicates. Searches and iterative fits give the same result on distinct vectors weighted by their counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.draws import DEFAULT_SEED, seeded_hash, uniform
from cohortlab.runtime import materialize


def fingerprint() -> dict[str, Column]:
    """Return a 128-bit hash of ``features`` as two columns, which sort much faster than the vectors themselves."""
    return {
        name: seeded_hash(DEFAULT_SEED, name, "features")
        for name in ("fingerprint_high", "fingerprint_low")
    }


def is_mostly_duplicates(df: DataFrame, group_cols: Sequence[str] = ()) -> bool:
    """Return whether :func:`deduplicate_with_counts` is estimated to keep fewer than half of the rows."""
    return estimate_distinct_ratio(df, group_cols) < 0.5


def estimate_distinct_ratio(df: DataFrame, group_cols: Sequence[str] = ()) -> float:
    """Estimate the fraction of rows that :func:`deduplicate_with_counts` would keep, without shuffling them."""
    n_rows, n_distinct = df.agg(
        F.count("*"), F.approx_count_distinct(F.xxhash64(*group_cols, "features"))
    ).first()
    return n_distinct / n_rows if n_rows else 1.0


def deduplicate_with_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on ``group_cols`` and ``features`` and materialize the result.

    Each output row has the lowest ``id`` of its duplicates and their count as ``n_rows``.
    """
    deduplicated_df = df.groupBy(*group_cols, "features").agg(
        F.min("id").alias("id"), F.count("*").alias("n_rows")
    )
    # A fixed row order makes downstream sums and MLlib's sampling reproducible.
    return materialize(deduplicated_df.sortWithinPartitions("id", *group_cols))


def weighted_random_order(seed: int, purpose: str) -> Column:
    """Return a random sort key that puts each deduplicated row first with probability proportional to ``n_rows``."""
    return -F.log1p(-uniform(seed, purpose, "id")) / F.col("n_rows")
