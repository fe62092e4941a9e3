"""Tests for exact deduplication and the counting quotient filter, which is checked against ``Counter``."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.llm.exact_duplicates import (
    _compute_digests,
    _find_duplicate_candidates,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from cohortlab.llm.quotient_filter import FINGERPRINT_BITS, QuotientFilter
from tests.helpers import to_pandas
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
)

MAX_FINGERPRINT = 2**FINGERPRINT_BITS - 1
CLUSTERED_FINGERPRINTS = st.one_of(
    st.integers(0, 9),
    st.integers(MAX_FINGERPRINT - 9, MAX_FINGERPRINT),
    st.integers(0, MAX_FINGERPRINT),
)


@given(st.lists(st.lists(CLUSTERED_FINGERPRINTS, max_size=80), min_size=1, max_size=5))
@settings(deadline=None)
def test_serialized_filters_of_any_size_merge_losslessly(partitions):
    serialized_filters = [
        QuotientFilter.of(np.array(partition, np.int64)).to_bytes()
        for partition in partitions
    ]
    fingerprints, counts = QuotientFilter.merged(
        map(QuotientFilter.from_bytes, serialized_filters)
    ).entries()
    assert list(zip(fingerprints, counts, strict=True)) == sorted(
        sum(map(Counter, partitions), Counter()).items()
    )


def test_counts_can_exceed_slot_capacity():
    counts = np.array([2**32 - 1, 1, 2**32, 10**12])
    assert (
        QuotientFilter.of(np.arange(4), counts).entries()[1].tolist() == counts.tolist()
    )


def test_one_million_duplicates_use_two_slots():
    assert np.count_nonzero(QuotientFilter.of(np.full(10**6, 77)).kinds) == 2


@pytest.mark.parametrize("fingerprint_bits", [FINGERPRINT_BITS, 0])
def test_fingerprint_collisions_do_not_cause_false_duplicates(spark, fingerprint_bits):
    texts = [
        "ab c",
        "a\tb\r\nc",
        "a b  c",
        "abC",
        "ab\u00a0c",
        "é é",
        "é  é",
        *map(str, range(30)),
    ]
    rows = to_pandas(
        find_exact_duplicates(create_documents_df(spark, texts), fingerprint_bits),
        "doc_id",
    )
    assert list(rows.keep_id) == [1, 1, 1, 3, 4, 6, 6, *range(7, 37)]
    assert (
        list(rows.group_size) == [3, 3, 3, 1, 1, 2, 2, *[1] * 30]
        and rows.kept.sum() == 34
    )
    assert rows.text_sha256[0] == hashlib.sha256(b"abc").hexdigest()


def test_only_duplicates_become_candidates_on_skewed_data(spark):
    docs = create_documents_df(
        spark, [str(i) if i % 3 else "the same" for i in range(9000)]
    )
    assert sorted(
        collect_by_doc_id(
            _find_duplicate_candidates(_compute_digests(docs), FINGERPRINT_BITS)
        )
    ) == list(range(0, 9000, 3))
    assert to_pandas(
        find_exact_duplicates(docs)
    ).group_size.value_counts().to_dict() == {1: 6000, 3000: 3000}


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents_df(spark)
    rows = collect_by_doc_id(find_exact_duplicates(docs))
    assert (
        sorted(rows) == EDGE_CASE_IDS
        and [rows[doc_id].keep_id for doc_id in (1, 2, 3)] == [3, 3, 3]
        and rows[4].group_size == 1
    )
    assert sorted(collect_by_doc_id(drop_exact_duplicates(docs))) == [-8, 3, 4, 5, 6, 7]
    assert find_exact_duplicates(docs.limit(0)).isEmpty()
