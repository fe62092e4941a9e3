"""Tests for deduplicating and filtering documents by ID."""

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import corpus
from cohortlab.llm.corpus import (
    map_texts,
    deduplicate_by_id,
    keep_ids,
    select_texts,
    exclude_ids,
)
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
)


def test_deduplicate_by_id_keeps_longest_text_and_preserves_schema(spark):
    docs = create_edge_case_documents_df(spark)
    deduplicated_df = deduplicate_by_id(docs)
    rows = collect_by_doc_id(deduplicated_df)
    assert (
        deduplicated_df.dtypes == docs.dtypes
        and sorted(rows) == EDGE_CASE_IDS
        and rows[5].text == "the longer of two texts"
    )


@pytest.mark.parametrize(
    ("bound", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_ids_are_broadcast_only_within_threshold(spark, monkeypatch, bound, join):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", bound)
    docs = create_documents_df(spark, "abcd")
    ids_df = spark.range(2, 5).toDF("doc_id")
    filtered_df = keep_ids(docs, ids_df)
    assert join in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        collect_sorted_tuples(exclude_ids(docs, ids_df)),
        collect_sorted_tuples(filtered_df),
    ) == ([(0, "a"), (1, "b")], [(2, "c"), (3, "d")])


def test_map_texts_limits_batch_size_without_splitting_documents(spark):
    docs = create_documents_df(spark, ["x" * (corpus.SLICE_BYTES // 4)] * 20).coalesce(
        1
    )
    batch_sizes = [
        row.n
        for row in map_texts(docs, lambda batch: {"n": [len(batch)]}, "n int").collect()
    ]
    assert sum(batch_sizes) == 20 and max(batch_sizes) == 4


def test_invalid_utf8_is_replaced(spark):
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.unhex(F.lit("61FF")).cast("string").alias("text")
    )
    assert collect_sorted_tuples(select_texts(docs)) == [(0, "a\ufffd")]
