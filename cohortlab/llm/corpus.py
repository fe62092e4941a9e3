"""Shared helpers for corpus operators: deduplication and filtering by id, and batched text processing."""

import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlab.runtime import materialize

MAX_BROADCAST_IDS = 2_000_000
SLICE_BYTES = 2**19


def select_texts(docs_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Null text becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return docs_df.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        _sanitized_text().alias("text"),
        *extra_cols,
    )


def _sanitized_text() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null ``doc_id`` are dropped. Among duplicates, the row with the longest text is kept.
    Only the ids are shuffled unless there are duplicates.
    """
    docs_df = docs_df.filter(F.col("doc_id").isNotNull())
    duplicate_ids_df = (
        docs_df.groupBy("doc_id").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    if duplicate_ids_df.count() == 0:
        return docs_df
    row = F.struct("*")
    sort_key = F.struct(F.length("text"), F.to_json(row))
    deduplicated_df = (
        keep_ids(docs_df, duplicate_ids_df)
        .groupBy("doc_id")
        .agg(F.max_by(row, sort_key).alias("row"))
    )
    return exclude_ids(docs_df, duplicate_ids_df).union(deduplicated_df.select("row.*"))


def keep_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids_df``."""
    return _filter_by_id(docs_df, ids_df, "left_semi")


def exclude_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids_df``."""
    return _filter_by_id(docs_df, ids_df, "left_anti")


def _filter_by_id(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``. Small id sets are broadcast to avoid shuffling text; large ones use a sort-merge join."""
    join_keys_df = materialize(ids_df.select(F.col("doc_id").alias("listed_id")))
    hint = "broadcast" if join_keys_df.count() <= MAX_BROADCAST_IDS else "merge"
    return docs_df.join(
        join_keys_df.hint(hint), F.col("doc_id") == join_keys_df["listed_id"], how
    )


def map_texts(
    texts_df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of whole documents, each with about ``SLICE_BYTES`` of non-null ``text``.

    ``func`` returns the columns of ``schema`` keyed by name, with any number of rows. Batching makes task
    memory scale with the longest document rather than with the partition size.
    """
    return texts_df.mapInArrow(partial(_map_slices, func, arrow_schema(schema)), schema)


def drop_texts(
    docs_df: DataFrame, should_drop: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Drop the rows whose text is flagged by ``should_drop``, preserving all columns. Never triggers a shuffle.

    The predicate receives texts sanitized as in :func:`select_texts` and batched as in :func:`map_texts`. Like any
    filter, it is re-evaluated on every pass over the result.
    """

    @F.arrow_udf("boolean")
    def is_rejected(texts: pa.Array) -> pa.Array:
        masks = [
            should_drop(batch["text"].to_pylist())
            for batch in _slice_batches([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate([np.empty(0, bool), *masks]))

    return docs_df.filter(~is_rejected(_sanitized_text()))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _map_slices(
    func: Callable[[pa.RecordBatch], Mapping],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        yield pa.RecordBatch.from_pydict(func(batch), schema)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            yield batch.slice(start, end - start)
