"""Near-duplicate detection: LSH forest candidates, exact Jaccard verification, then connected components.

Documents with identical shingle sets are grouped first, so duplicates add no search cost. In dense regions of the
forest, an exact search restricted to those documents adds every remaining edge that would connect two components.
"""

import hashlib
import string
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.corpus import (
    map_texts,
    deduplicate_by_id,
    keep_ids,
    select_texts,
    exclude_ids,
)
from cohortlab.llm.crowds import (
    hub_candidate_pairs,
    cross_component_pairs,
    prefix_postings,
)
from cohortlab.llm.hashing import Words, fold
from cohortlab.llm.lsh_forest import (
    search_forest,
    minhash_signatures,
    required_tree_count,
)
from cohortlab.operators.skew import join_salted
from cohortlab.runtime import materialize

_SIGNATURES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_digest binary, signature array<smallint>"
)


def find_near_duplicates(
    docs: DataFrame, percent: int = 85, width: int = 5, region_size: int = 24
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per document.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document's shingles are its distinct n-grams
    of ``width`` words, or the whole text if it is shorter. Two documents match if their Jaccard similarity is at least
    ``percent`` percent. There are no false positives, and the false negative rate at the threshold is about 2e-6.
    ``region_size`` only shifts work between the LSH forest and the exact search.

    Texts that are null or have no words match nothing. Null and duplicate ids follow :func:`deduplicate_by_id`.
    """
    return _assign_components(
        select_texts(deduplicate_by_id(docs)), percent, width, region_size
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 85, width: int = 5, region_size: int = 24
) -> DataFrame:
    """Keep one document per component, as chosen by :func:`find_near_duplicates`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        _assign_components(select_texts(docs), percent, width, region_size).filter(
            "not kept"
        ),
    )


def _assign_components(
    texts: DataFrame, percent: int, width: int, region_size: int
) -> DataFrame:
    if not 50 <= percent <= 100 or width < 1 or region_size < 2:
        raise ValueError(
            "The similarity must be 50 to 100 percent, a shingle needs a word and a region two places."
        )
    signatures = materialize(
        map_texts(
            texts,
            partial(_minhash_batch, width, required_tree_count(percent / 100)),
            _SIGNATURES_SCHEMA,
        )
    )
    representatives = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_copies"),
            F.first("signature").alias("signature"),
        )
    )
    components = _link(texts, representatives, percent, width, region_size)
    digest_components = (
        representatives.join(components, "doc_id", "left")
        .filter("n_copies > 1 or component_id is not null")
        .select(
            "set_digest", F.coalesce("component_id", "doc_id").alias("component_id")
        )
    )
    component_id = F.coalesce("component_id", "doc_id")
    return join_salted(signatures, digest_components, ["set_digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _link(
    texts: DataFrame,
    representatives: DataFrame,
    percent: int,
    width: int,
    region_size: int,
) -> DataFrame:
    """Compute connected components over one document per distinct shingle set. Only candidate texts are re-read."""
    neighbor_pairs, dense_region_ids = search_forest(
        representatives, percent / 100, region_size
    )
    neighbor_pairs = materialize(neighbor_pairs)
    candidate_ids = (
        neighbor_pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
        .union(dense_region_ids)
        .distinct()
    )
    shingle_sets = map_texts(
        keep_ids(texts, candidate_ids),
        partial(_shingle_batch, width),
        "doc_id bigint, shingles array<bigint>",
    )
    shingle_sets = materialize(shingle_sets)

    postings = prefix_postings(keep_ids(shingle_sets, dense_region_ids), percent)
    edges = _verify_candidates(
        neighbor_pairs.union(hub_candidate_pairs(postings)), shingle_sets, percent
    )
    components = connected_components(edges)
    extra_edges = _verify_candidates(
        cross_component_pairs(postings, components), shingle_sets, percent
    )
    return (
        connected_components(edges.union(extra_edges))
        if extra_edges.count()
        else components
    )


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Materialize the distinct candidate pairs whose exact Jaccard similarity meets the threshold."""
    pairs = joined = materialize(candidates.distinct())
    if pairs.count() == 0:
        return pairs
    for side in "ab":
        side_sets = keep_ids(
            shingle_sets, pairs.select(F.col(side).alias("doc_id")).distinct()
        ).toDF(side, f"set_{side}")
        joined = join_salted(joined, side_sets, [side], like=pairs)
    n_common, size_a, size_b = (
        F.size(s).cast("bigint")
        for s in (F.array_intersect("set_a", "set_b"), "set_a", "set_b")
    )
    return materialize(
        joined.filter((100 + percent) * n_common >= percent * (size_a + size_b)).select(
            "a", "b"
        )
    )


def _normalize_ascii_char(character: str) -> str:
    return (
        " "
        if character in string.whitespace
        else character.lower() if character.isascii() else character
    )


def _build_shingle_sets(width: int, batch: pa.RecordBatch) -> list:
    return Words.of(
        fold(batch["text"].to_pylist(), _normalize_ascii_char)
    ).shingle_sets(width)


def _minhash_batch(width: int, n_trees: int, batch: pa.RecordBatch) -> dict:
    shingle_sets = _build_shingle_sets(width, batch)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": list(map(len, shingle_sets)),
        "set_digest": [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ],
        "signature": minhash_signatures(shingle_sets, n_trees),
    }


def _shingle_batch(width: int, batch: pa.RecordBatch) -> dict:
    return {
        "doc_id": batch["doc_id"],
        "shingles": [
            shingles.view("int64") for shingles in _build_shingle_sets(width, batch)
        ],
    }
