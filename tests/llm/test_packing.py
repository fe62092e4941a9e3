"""Tests for length bucketing against a brute-force search, and round-trip tests for batch packing."""

import itertools
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.llm import queries
from cohortlab.llm.packing import (
    fill_batches,
    optimal_boundaries,
    pack_batches,
    plan_batches,
)
from cohortlab.llm.tokenizer import Tokenizer
from cohortlab.runtime import create_local_df
from tests.helpers import to_pandas
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    create_documents_df,
    create_edge_case_documents_df,
    random_words,
    table,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=10),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    lengths, counts = np.array(sorted(histogram.items())).T

    def total_padded_length(boundaries):
        return counts @ np.take(boundaries, np.searchsorted(boundaries, lengths))

    candidates = itertools.combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    actual = optimal_boundaries(lengths, counts, n_buckets)
    assert len(actual) <= n_buckets and total_padded_length(actual) == min(
        total_padded_length([*candidate, lengths[-1]]) for candidate in candidates
    )


def test_batches_fill_token_budget_and_preserve_all_tokens(
    spark, medium_tables, tokenizer
):
    plan = to_pandas(queries.training_batches(spark, medium_tables), "batch_id", "slot")
    docs = table(medium_tables, "documents").sort_values("doc_id")
    assert list(plan.groupby("doc_id").n_tokens.sum()) == [
        len(tokenizer.encode(text)) for text in docs.text
    ]
    assert (
        plan.n_tokens <= plan.padded_length
    ).all() and plan.n_tokens.sum() > 0.9 * plan.padded_length.sum()
    assert list(plan.slot) == list(plan.groupby("batch_id").cumcount())
    batches = (
        plan.groupby(["batch_id", "padded_length"]).size().reset_index(name="n_rows")
    )
    is_last = ~batches.padded_length.duplicated(keep="last")
    capacity = 65_536 // batches.padded_length
    assert list(batches.batch_id) == list(range(len(batches))) and is_last.sum() == 16
    assert (batches.n_rows <= capacity).all() and (
        is_last | (batches.n_rows == capacity)
    ).all()


def test_packing_round_trips_and_is_independent_of_partitioning(spark, tokenizer):
    rng = random.Random(0)
    texts = [" ".join(random_words(rng, rng.randrange(60))) for _ in range(80)] + [
        "<|endoftext|> \U0001f600"
    ] * 3
    docs = create_documents_df(spark, texts)
    options = {"max_length": 64, "n_buckets": 4, "token_budget": 200}
    plan_df = plan_batches(docs, tokenizer, **options)
    plan = to_pandas(plan_df, "doc_id", "token_start")
    assert plan.equals(
        to_pandas(
            plan_batches(docs.repartition(3), tokenizer, **options),
            "doc_id",
            "token_start",
        )
    )
    batches = {
        batch.batch_id: batch
        for batch in fill_batches(docs, plan_df, tokenizer).collect()
    }
    assert {
        batch.batch_id: batch
        for batch in pack_batches(docs, tokenizer, **options).collect()
    } == batches
    assert all(np.array(batch.input_ids).size <= 200 for batch in batches.values())
    for doc_id, rows in plan.groupby("doc_id"):
        *token_ids, last_token = (
            token
            for row in rows.itertuples()
            for token in batches[row.batch_id].input_ids[row.slot][: row.n_tokens]
        )
        assert (tokenizer.encoding.decode(token_ids), last_token) == (
            texts[doc_id],
            tokenizer.end_of_text,
        )


def test_training_batches_hashes_padded_token_ids_per_slot(
    spark, small_tables, tokenizer
):
    rows = queries.training_batches(spark, small_tables).collect()
    texts = table(small_tables, "documents").set_index("doc_id").text
    padded_rows = []
    for row in rows:
        token_ids = tokenizer.encode(texts[row.doc_id])[
            row.token_start : row.token_start + row.n_tokens
        ]
        padded_rows.append(
            (
                row.input_ids_hash,
                token_ids
                + [tokenizer.end_of_text] * (row.padded_length - row.n_tokens),
            )
        )
    assert (
        rows
        and create_local_df(spark, padded_rows, "hash bigint, ids array<int>")
        .filter("hash != xxhash64(ids)")
        .isEmpty()
    )


def test_tokenizer_matches_reference_pattern(tokenizer):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = {
        tokenizer.encoding.decode_single_token_bytes(rank): rank
        for rank in range(tokenizer.end_of_text)
    }
    reference_encoding = tiktoken.Encoding(
        "published", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(0)
    for _ in range(5000):
        text = "".join(
            rng.choices(
                "''strevmld   \n\n\t\xa0　\x1c19².-é漢\U0001f600", k=rng.randrange(40)
            )
        )
        assert tokenizer.encode(text)[:-1] == reference_encoding.encode_ordinary(text)


def test_long_texts_are_encoded_without_truncation(tokenizer):
    assert tokenizer.encode(LONG_TEXT)[:-1] == tokenizer.encoding.encode_ordinary(
        LONG_TEXT
    )
    assert (
        tokenizer.encoding.decode(tokenizer.encode(" " * 2_000_000 + "x")[:-1])
        == " " * 2_000_000 + "x"
    )


def test_handles_edge_case_rows(spark, tokenizer):
    docs = create_edge_case_documents_df(spark)
    token_counts = (
        to_pandas(plan_batches(docs, tokenizer)).groupby("doc_id").n_tokens.sum()
    )
    assert list(token_counts.index) == EDGE_CASE_IDS
    assert (token_counts[1], token_counts[2], token_counts[6]) == (
        1,
        1,
        len(tokenizer.encode(LONG_TEXT)),
    )
    assert plan_batches(docs.limit(0), tokenizer).isEmpty()
