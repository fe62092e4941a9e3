"""Exact deduplication: find candidates with counting quotient filters, then verify them by byte comparison.

Each partition counts its fingerprints in one small filter per shard of the fingerprint space, and the filters are
merged by shard. A text with a million copies therefore takes only one entry per partition. Only documents whose
fingerprint occurs more than once are reread and compared.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.corpus import (
    map_texts,
    deduplicate_by_id,
    keep_ids,
    select_texts,
    exclude_ids,
)
from cohortlab.llm.hashing import run_starts
from cohortlab.llm.quotient_filter import FINGERPRINT_BITS, QuotientFilter
from cohortlab.operators.skew import join_salted
from cohortlab.runtime import materialize, partition_count, task_count

WHITE_SPACE = b" \t\n\v\f\r"
_MOST_BUFFERED_FINGERPRINTS = 2_000_000


def find_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are compared and hashed with ASCII whitespace removed; null is treated as empty. Each duplicate group keeps
    the text with the most code points, with ties broken by the smallest id.
    Lowering ``fingerprint_bits`` produces more candidates to verify but never changes the result.
    Null and duplicate ids are handled as in :func:`deduplicate_by_id`.
    """
    texts = select_texts(deduplicate_by_id(docs))
    digests = _compute_digests(texts)
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(
        _verify_duplicate_groups(texts, digests, fingerprint_bits), "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that :func:`find_exact_duplicates` keeps, preserving all columns."""
    docs = deduplicate_by_id(docs)
    groups = _verify_duplicate_groups(
        select_texts(docs), _compute_digests(select_texts(docs)), FINGERPRINT_BITS
    )
    return exclude_ids(docs, groups.filter("doc_id != keep_id"))


def _compute_digests(texts: DataFrame) -> DataFrame:
    return materialize(map_texts(texts, _digest_batch, "doc_id bigint, digest binary"))


def _verify_duplicate_groups(
    texts: DataFrame, digests: DataFrame, fingerprint_bits: int
) -> DataFrame:
    """Group candidates by normalized content and return ``doc_id``, ``keep_id`` and ``group_size`` for each."""
    candidates = keep_ids(texts, _find_duplicate_candidates(digests, fingerprint_bits))
    contents = materialize(
        map_texts(
            candidates,
            _normalize_batch,
            "doc_id bigint, n_points bigint, content binary",
        )
    )
    groups = contents.groupBy("content").agg(
        F.min_by("doc_id", F.struct(-F.col("n_points"), "doc_id")).alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    return join_salted(contents, materialize(groups), ["content"]).select(
        "doc_id", "keep_id", "group_size"
    )


def _find_duplicate_candidates(digests: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Return the ids of documents whose fingerprint occurs more than once.

    The join key packs the shard into the high bits and the fingerprint into the low bits.
    """
    if not 0 <= fingerprint_bits <= FINGERPRINT_BITS:
        raise ValueError(f"A fingerprint has at most {FINGERPRINT_BITS} bits.")
    n_partitions = partition_count(digests.sparkSession, digests.count())
    n_shards = max(n_partitions, task_count(digests.sparkSession))
    shard, fingerprint = (
        F.conv(F.hex(F.substring("digest", start, 7)), 16, 10).cast("bigint")
        for start in (1, 8)
    )
    key = (
        F.shiftleft(shard % n_shards, FINGERPRINT_BITS)
        + fingerprint % 2**fingerprint_bits
    )
    doc_keys = digests.select("doc_id", key.alias("key"))
    filters = (
        doc_keys.select("key")
        .coalesce(n_partitions)
        .mapInArrow(_build_filters, "shard bigint, filter binary")
    )
    duplicate_keys = filters.groupBy("shard").applyInArrow(
        _find_duplicate_keys, "key bigint"
    )
    return join_salted(doc_keys, duplicate_keys, ["key"], "left_semi")


def _remove_whitespace(batch: pa.RecordBatch) -> list[bytes]:
    return [
        text.translate(None, WHITE_SPACE)
        for text in batch["text"].cast(pa.large_binary()).to_pylist()
    ]


def _digest_batch(batch: pa.RecordBatch) -> dict:
    return {
        "doc_id": batch["doc_id"],
        "digest": [
            hashlib.sha256(content).digest() for content in _remove_whitespace(batch)
        ],
    }


def _normalize_batch(batch: pa.RecordBatch) -> dict:
    return {
        "doc_id": batch["doc_id"],
        "n_points": pc.utf8_length(batch["text"]),
        "content": _remove_whitespace(batch),
    }


def _build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch["key"].to_numpy())
        if sum(map(len, buffered)) >= _MOST_BUFFERED_FINGERPRINTS:
            yield _build_shard_filters(np.concatenate(buffered))
            buffered.clear()
    if buffered:
        yield _build_shard_filters(np.concatenate(buffered))


def _build_shard_filters(keys: np.ndarray) -> pa.RecordBatch:
    shards, fingerprints = np.divmod(np.sort(keys), 2**FINGERPRINT_BITS)
    starts = run_starts(shards)
    filters = [
        QuotientFilter.of(part).to_bytes()
        for part in np.split(fingerprints, starts[1:])
    ]
    return pa.record_batch({"shard": shards[starts], "filter": filters})


def _find_duplicate_keys(filters: pa.Table) -> pa.Table:
    merged = QuotientFilter.merged(
        map(QuotientFilter.from_bytes, filters["filter"].to_pylist())
    )
    fingerprints, counts = merged.entries()
    return pa.table(
        {
            "key": (filters["shard"][0].as_py() << FINGERPRINT_BITS)
            + fingerprints[counts > 1]
        }
    )
