"""Tests for vectorised word and shingle hashing against pure-Python reference implementations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.llm.hashing import (
    HashIndex,
    Words,
    alphanumeric,
    fold,
    mix64,
    sort_with_indices,
)

TEXTS = st.lists(st.text("aaAbé漢 \n.\x00", max_size=60), max_size=6)


def _tokenize(text):
    return "".join(map(alphanumeric, text)).split()


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashes, offsets = Words.of(fold(texts, alphanumeric)).shingles(width)
    shingles_per_text = [
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(_tokenize, texts)
    ]
    all_shingles = [shingle for shingles in shingles_per_text for shingle in shingles]
    assert np.diff(offsets).tolist() == list(map(len, shingles_per_text))
    assert (
        len(set(all_shingles))
        == len(set(hashes.tolist()))
        == len(set(zip(all_shingles, hashes.tolist(), strict=True)))
    )


def test_long_word_hashes_depend_on_all_bytes_and_block_order():
    words = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        *("a" * n for n in range(1, 40)),
        "a" * 5000 + "b",
        "a" * 5001,
    ]
    assert len(set(Words.of(fold(words, alphanumeric)).hashes())) == len(words)


def test_stem_hash_matches_hash_of_identical_word():
    words = Words.of(fold(["foolishness fool of"], alphanumeric))
    assert words.stem_hashes([4])[0].tolist() == words.hashes()[[1, 1, 2]].tolist()


@given(st.lists(st.integers(0, 20)), st.lists(st.integers(0, 40)))
@settings(deadline=None)
def test_hash_index_finds_all_matches(indexed_keys, probe_keys):
    sorted_hashes = np.sort(mix64(np.array(indexed_keys, np.uint64)))
    probe_hashes = mix64(np.array(probe_keys, np.uint64))
    assert (
        np.column_stack(HashIndex(sorted_hashes).find(probe_hashes)).tolist()
        == np.argwhere(probe_hashes[:, None] == sorted_hashes).tolist()
    )


@given(
    st.lists(
        st.integers(0, 2**64 - 1)
        | st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
    )
)
@settings(deadline=None)
def test_sort_with_indices_is_stable_even_when_only_low_bits_differ(hashes):
    sorted_hashes, indices = sort_with_indices(np.array(hashes, np.uint64))
    assert sorted_hashes.tolist() == sorted(hashes)
    assert indices.tolist() == sorted(range(len(hashes)), key=hashes.__getitem__)
