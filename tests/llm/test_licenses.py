"""Tests for license span detection on synthetic text."""

import random
import re

import pytest

from cohortlab.llm.license_templates import NOTICES, TEMPLATES, Template
from cohortlab.llm.licenses import scan_licenses, word_count
from cohortlab.llm.queries import license_report
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted_tuples
from tests.llm.corpora import (
    create_documents_df,
    create_edge_case_documents_df,
    random_words,
)

TEMPLATE_WORDS = [f"w{i}" for i in range(30)]
FUZZY_TEMPLATES = [Template("made-up", " ".join(TEMPLATE_WORDS), 0.8)]


def _collect_license_spans(spark, texts, templates):
    matches = scan_licenses(create_documents_df(spark, texts), templates)
    return collect_sorted_tuples(
        matches.select("doc_id", "start_word", "end_word", "similarity")
    )


def test_finds_all_exact_matches_including_overlaps(spark):
    rng = random.Random(0)
    phrases = [list("aaa"), list("abab"), list("abaab")]
    texts = [rng.choices("ab", k=rng.randrange(40)) for _ in range(60)]
    expected = [
        (doc_id, start, start + len(phrase), 1.0)
        for doc_id, words in enumerate(texts)
        for phrase in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    assert_same_rows(
        _collect_license_spans(
            spark, map(" ".join, texts), [Template("x", " ".join(p)) for p in phrases]
        ),
        expected,
    )


def test_fuzzy_matching_merges_nearby_diagonals_and_counts_edits(spark):
    variants = [
        [
            *TEMPLATE_WORDS[:10],
            "two",
            "more",
            *TEMPLATE_WORDS[10:20],
            *TEMPLATE_WORDS[21:],
        ],
        [*TEMPLATE_WORDS[:15], "other", *TEMPLATE_WORDS[16:]],
        TEMPLATE_WORDS[:24],
        TEMPLATE_WORDS + TEMPLATE_WORDS,
        TEMPLATE_WORDS[:23],
        TEMPLATE_WORDS[15:] + TEMPLATE_WORDS[:15],
        [word if i % 4 < 3 else "other" for i, word in enumerate(TEMPLATE_WORDS)],
        [
            *TEMPLATE_WORDS[:15],
            *random_words(random.Random(0), 20),
            *TEMPLATE_WORDS[15:],
        ],
    ]
    matches = _collect_license_spans(
        spark,
        ["Before it: " + " ".join(words).upper() + ". After." for words in variants],
        FUZZY_TEMPLATES,
    )
    assert_same_rows(
        matches,
        [
            (0, 2, 33, 0.9),
            (1, 2, 32, 29 / 30),
            (2, 2, 26, 0.8),
            (3, 2, 32, 1.0),
            (3, 32, 62, 1.0),
        ],
    )


def test_detects_all_notices_across_comment_markers_and_line_breaks(spark):
    texts = [notice.text.replace(" ", "\n * ") for notice in NOTICES]
    matches = set(
        collect_sorted_tuples(
            scan_licenses(create_documents_df(spark, texts)).select(
                "doc_id", "label", "similarity"
            )
        )
    )
    assert matches >= {
        (doc_id, notice.label, 1.0) for doc_id, notice in enumerate(NOTICES)
    }


def test_case_folding_and_word_delimiters_are_ascii_only(spark):
    texts = ["under the MİT license", "cc by\u00a0nc", "écc by nc", "x CC_BY^NC"]
    assert _collect_license_spans(spark, texts, TEMPLATES) == [(3, 1, 4, 1.0)]


def test_handles_edge_case_rows_and_templates(spark):
    templates = [
        Template("end", "word119997 word119998 word119999"),
        Template("twice", "that comes twice"),
    ]
    matches = scan_licenses(create_edge_case_documents_df(spark), templates).select(
        "doc_id", "start_word", "quotation"
    )
    assert collect_sorted_tuples(matches) == [
        (4, 2, templates[1].text),
        (6, 119_997, templates[0].text),
    ]
    assert (
        _collect_license_spans(spark, [], TEMPLATES)
        == _collect_license_spans(spark, ["cc by nc"], [])
        == []
    )
    with pytest.raises(ValueError, match="needs 3"):
        _collect_license_spans(spark, [], [Template("short", "two words")])


def test_word_count_splits_on_non_alphanumeric_ascii(spark):
    chars = [*map(chr, range(300)), "\u2028", "\uffff", "\U0001f600"]
    docs = create_documents_df(spark, [f"a{char}b" for char in chars])
    expected = [
        (doc_id, 2 if char.isascii() and not char.isalnum() else 1)
        for doc_id, char in enumerate(chars)
    ]
    assert_same_rows(
        collect_sorted_tuples(docs.select("doc_id", word_count(docs.text))), expected
    )


def test_report_counts_words_in_edge_case_rows_without_regex_ranges(spark, tmp_path):
    create_edge_case_documents_df(spark).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = license_report(spark, str(tmp_path))
    char_classes = re.findall(r"\[\^(.*?)\]\+", get_physical_plan(report))
    assert char_classes and not any("-" in char_class for char_class in char_classes)
    expected = [(-8, 3), (1, 0), (2, 0), (3, 0), (4, 7), (5, 5), (6, 120_000), (7, 1)]
    assert_same_rows(
        collect_sorted_tuples(report.select("doc_id", "n_words")), expected
    )
