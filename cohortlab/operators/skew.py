"""Shuffle joins that stay parallel when the join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.runtime import is_broadcastable, materialize, task_count

MAX_HOT_KEYS = 512
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS = 5


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    nested: str | None = None,
) -> DataFrame:
    """Materialize a lookup table, then use a broadcast join if it is small enough or :func:`join_salted` otherwise.

    The lookup schema must be flat except for ``nested``, an array of structs whose elements each count as a row
    in the size estimate.
    """
    materialized = materialize(lookup)
    if is_broadcastable(
        materialized.select("*", F.inline(nested)).drop(nested)
        if nested
        else materialized
    ):
        return df.join(F.broadcast(materialized), list(join_keys), how)
    return join_salted(df, materialized.hint("merge"), join_keys, how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to spread their rows across tasks.

    Each hot key gets salts in proportion to its frequency, and its ``lookup`` rows are replicated for each salt.
    Frequencies are estimated in one extra pass over the keys of ``df``, or of ``like`` if that has the same
    keys and is cheaper to read. The estimate affects only partition balance, never the result.
    """
    n_salts = _salts_per_key(df if like is None else like, join_keys)
    if n_salts is None:
        return df.join(lookup, list(join_keys), how)
    hash_cols = [
        df[index]
        for index, (_, dtype) in enumerate(df.dtypes)
        if "<" not in dtype and dtype != "binary"
    ]
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(*hash_cols), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def _salts_per_key(df: DataFrame, join_keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts for a row's key, or ``None`` if there are no hot keys."""
    key_hash = F.xxhash64(*join_keys)
    counts_df = (
        df.select(key_hash.alias("key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
    )
    key_counts = dict(
        counts_df.orderBy(F.desc("count"), "key").limit(MAX_HOT_KEYS + 1).collect()
    )
    rows_per_task = max(
        key_counts.pop(None, 0) / task_count(df.sparkSession), _MIN_SAMPLED_ROWS
    )
    hot_keys = {
        f"{key}L": math.ceil(n / rows_per_task)
        for key, n in key_counts.items()
        if n > 2 * rows_per_task
    }
    if not hot_keys:
        return None
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in join_keys)})"
    salt_map_sql = f"map({', '.join(f'{key}, {n}L' for key, n in hot_keys.items())})"
    return F.expr(
        f"if({hash_sql} in ({', '.join(hot_keys)}), {salt_map_sql}[{hash_sql}], 1L)"
    )
