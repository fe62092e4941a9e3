"""MinHash signatures and an LSH forest over them (Bawa, Condie and Ganesan, 2005), stored as one sorted table.

Each tree derives its labels from a different offset in the signature, and its leaves are sorted by label. A *region*
is the subtree under a common prefix. Regions start at ``MIN_DEPTH`` and are split until they contain at most
``region_size`` documents, so a document's candidates are those that share its longest prefixes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.hashing import mix64, run_starts
from cohortlab.runtime import materialize

MIN_DEPTH = 5
MISS_RATE = 1e-6
_FURTHER_LEVELS, _LEVEL_BITS = 15, 4
_SHINGLES_PER_CHUNK = 2048


def required_tree_count(similarity: float) -> int:
    """Return the number of trees needed to keep the false negative rate within ``MISS_RATE`` at this similarity.

    A pair is missed if it shares a prefix of ``MIN_DEPTH`` levels in none of the trees.
    """
    return max(
        4,
        math.ceil(
            math.log(MISS_RATE) / math.log(max(1 - similarity**MIN_DEPTH, MISS_RATE))
        ),
    )


def minhash_signatures(shingle_sets: list[np.ndarray], n_trees: int) -> pa.Array:
    """Compute each set's MinHash signature, with ``MIN_DEPTH`` permutations per tree and 16 bits per minimum."""
    multipliers = (
        mix64(np.arange(1, n_trees * MIN_DEPTH + 1, dtype=np.uint64)).astype(np.uint32)[
            :, None
        ]
        | 1
    )
    min_hashes = np.full((len(shingle_sets), len(multipliers)), 2**32 - 1, np.uint32)
    for row, shingles in zip(min_hashes, shingle_sets, strict=True):
        for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
            odd_hashes = (
                shingles[start : start + _SHINGLES_PER_CHUNK].astype(np.uint32) | 1
            )
            np.minimum(row, (multipliers * odd_hashes).min(axis=1), out=row)
    offsets = np.arange(len(shingle_sets) + 1) * len(multipliers)
    return pa.ListArray.from_arrays(offsets, (min_hashes >> 1).astype(np.int16).ravel())


def search_forest(
    signatures: DataFrame, similarity: float, region_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs (``a``, ``b``) and the ``doc_id`` of each overflow document.

    ``signatures`` should be materialized, with columns ``doc_id`` and ``signature``. Two documents that share
    ``MIN_DEPTH`` levels of any tree are either a candidate pair, rejected by comparing their full signatures, or both
    flagged as overflow: their region had to be split, or may continue in another task.
    """
    n_trees = required_tree_count(similarity)
    n_hashes = n_trees * MIN_DEPTH
    levels = [
        F.col("signature")[(F.col("start") + depth) % n_hashes]
        for depth in range(MIN_DEPTH + _FURTHER_LEVELS)
    ]
    path = sum(
        F.shiftleft(
            value.cast("bigint").bitwiseAND(2**_LEVEL_BITS - 1), _LEVEL_BITS * height
        )
        for height, value in enumerate(reversed(levels[MIN_DEPTH:]))
    )
    leaves = signatures.withColumn(
        "start", F.explode(F.lit(list(range(0, n_hashes, MIN_DEPTH))))
    ).select(
        F.xxhash64("start", *levels[:MIN_DEPTH]).alias("root"),
        path.alias("path"),
        "doc_id",
    )
    sorted_leaves = leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
        *leaves.columns
    )
    pairs = materialize(
        sorted_leaves.mapInArrow(
            partial(_pair_leaves, region_size), "a bigint, b bigint"
        ).distinct()
    )
    overflow_ids = pairs.filter("a = b").select(F.col("a").alias("doc_id"))
    return (
        _filter_by_signature_matches(
            pairs.filter("a < b"),
            signatures,
            _min_signature_matches(n_hashes, similarity),
        ),
        overflow_ids,
    )


def _pair_leaves(
    region_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair each leaf with the next one under its root and with the rest of its region. Self-pairs flag overflow."""
    for batch in filter(len, batches):
        roots, paths, ids = (column.to_numpy() for column in batch.columns)
        subtrees = np.cumsum(np.diff(roots, prepend=roots[0]) != 0)
        regions, is_split = _assign_regions(subtrees, paths, region_size)
        overflow_ids = ids[is_split | (subtrees == 0) | (subtrees == subtrees[-1])]
        pairs = [np.stack([overflow_ids, overflow_ids])]
        for step in range(1, region_size):
            groups = subtrees if step == 1 else regions
            left = np.flatnonzero(groups[:-step] == groups[step:])
            pairs.append(np.stack([ids[left], ids[left + step]]))
        yield pa.record_batch(
            dict(zip("ab", np.sort(np.hstack(pairs), axis=0), strict=True))
        )


def _assign_regions(
    subtrees: np.ndarray, paths: np.ndarray, region_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's region id (its first leaf's index) and whether the region is deeper than ``MIN_DEPTH``."""
    regions = np.arange(len(paths))
    for depth in range(_FURTHER_LEVELS, -1, -1):
        prefixes = paths >> _LEVEL_BITS * (_FURTHER_LEVELS - depth)
        starts = run_starts(subtrees + np.cumsum(np.diff(prefixes, prepend=0) != 0))
        sizes = np.diff(starts, append=len(paths))
        within_limit = np.repeat(sizes <= region_size, sizes)
        regions = np.where(within_limit, np.repeat(starts, sizes), regions)
    return regions, ~within_limit


def _filter_by_signature_matches(
    pairs: DataFrame, signatures: DataFrame, min_matches: int
) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            signatures.select(
                F.col("doc_id").alias(side), F.col("signature").alias(f"of_{side}")
            ),
            side,
        )
    n_matches = F.size(
        F.array_remove(F.zip_with("of_a", "of_b", lambda a, b: a == b), False)
    )
    return pairs.filter(n_matches >= min_matches).select("a", "b")


def _min_signature_matches(n_hashes: int, similarity: float) -> int:
    """Return the signature match count that sets of this similarity reach with probability ``1 - MISS_RATE``."""
    binomial_pmf = np.ones(1)
    for _ in range(n_hashes):
        binomial_pmf = np.convolve(binomial_pmf, [1 - similarity, similarity])
    return int(np.searchsorted(np.cumsum(binomial_pmf), MISS_RATE))
