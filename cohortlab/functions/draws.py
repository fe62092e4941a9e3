"""Seeded draws that depend on a row's key alone, so retries and repartitioning never change them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A 64-bit draw. Different purposes give unrelated draws for the same keys."""
    return F.xxhash64(F.lit(f"{seed}:{purpose}"), *keys)


def uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A draw from 0 up to, but not including, 1."""
    return F.shiftrightunsigned(seeded_hash(seed, purpose, *keys), 11) / float(2**53)


def md5_sort_key(seed: int, purpose: str, key: str) -> Column:
    """The hexadecimal MD5 of ``seed:purpose:key``: a random order that any other tool can repeat."""
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), F.col(key).cast("string")))
