"""Tests for PII detection against reference regexes. All names, numbers and keys are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest

from cohortlab.llm import queries
from cohortlab.llm.personal_data import (
    candidate_spans,
    find_pii,
    fit_span_model,
    redact,
)
from cohortlab.llm.weak_supervision import (
    estimate_reliabilities,
    fit_soft_label_regression,
)
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
    table,
)


def _is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _extract_digits(text):
    return list(map(int, re.findall("[0-9]", text)))


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(_extract_digits(text)) <= 19
        and _is_luhn_valid(_extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}

# Maps each input text to the span the model should detect beyond the base rules, or None if there is none.
EXTENDED_PII_CASES = {
    "Please call (212) 555-0142 today.": "local_phone=(212) 555-0142",
    "Her SSN is 123-45-6789.": "ssn=123-45-6789",
    "IBAN: DE89 3704 0044 0532 0130 00": "iban=DE89 3704 0044 0532 0130 00",
    'token = "0123456789abcdef0123456789abcdef"': "secret=0123456789abcdef0123456789abcdef",
    "Write to sam [at] example [dot] org": "spelled_email=sam [at] example [dot] org",
    "Signed, Dr. Quorn Velt.": "name=Dr. Quorn Velt",
    "We met Maria Schmidt there.": "name=Maria Schmidt",
    "See commit 0123456789abcdef0123456789abcdef.": None,
    "Order 000-12-3456 of 1999 costs 25.": None,
    "Along James Street, version 1.2.3.400": None,
}


def test_base_spans_match_reference_regexes(spark, medium_tables, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"..@@+- ()_aé\n\U0001f600",
        "1",
        "0",
        "255",
        "256",
        "0007",
        "1.2.",
        "b.c",
    ]
    fragments += ["+49 30", "4111 1111 1111 1111"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        None,
        *table(medium_tables, "documents").text,
    ]
    pd.DataFrame({"doc_id": range(len(texts)), "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    rows = collect_by_doc_id(queries.personal_data_report(spark, str(tmp_path)))
    assert len(rows) == len(texts) and all(
        sum(row[f"n_{kind}"] for row in rows.values()) > 20 for kind in BASE_PII_RULES
    )
    for doc_id, text in enumerate(texts):
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, is_valid)) in enumerate(BASE_PII_RULES.items())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        expected_spans, row = [span for *_, span in matches], rows[doc_id]
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans, text
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in BASE_PII_RULES] == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in BASE_PII_RULES
        ]


def test_span_model_detects_extended_pii_and_rejects_false_positives(spark):
    texts = list(EXTENDED_PII_CASES)
    model = fit_span_model(candidate_spans(create_documents_df(spark, texts * 5)))
    rows = find_pii(create_documents_df(spark, texts), model).collect()
    detected_spans = sorted(
        (row.doc_id, f"{row.kind}={texts[row.doc_id][row.start : row.end]}")
        for row in rows
    )
    assert detected_spans == [
        (doc_id, span)
        for doc_id, span in enumerate(EXTENDED_PII_CASES.values())
        if span
    ]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.8, 0.65]
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 3)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 3)) < 0.7)
    estimated, _ = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_classifier_fits_representable_soft_labels():
    features = np.array([[1.0, 0], [1, 1]])
    soft_labels = np.array([0.1, 0.8])
    weights = fit_soft_label_regression(features, soft_labels, np.array([1e9, 1e6]))
    assert 1 / (1 + np.exp(-features @ weights)) == pytest.approx(soft_labels, abs=1e-4)


def test_redaction_covers_overlapping_spans(spark):
    docs = create_documents_df(
        spark, ["é a@b.c, 1.2.3.4@d.e and +1 2.3.4.5 6789.", "nothing", None]
    )
    expected = [(0, "é [email], [email] and [phone]."), (1, "nothing"), (2, "")]
    assert collect_sorted_tuples(redact(docs, find_pii(docs))) == expected


def test_adversarial_input_does_not_cause_stack_overflow_or_quadratic_runtime(spark):
    texts = [
        "1" * 300_000,
        "1 " * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 200_000,
    ]
    texts += ["+1" + "(" * 300_000, "a@b.c " * 30_000]
    counts = (
        find_pii(create_documents_df(spark, texts)).groupBy("doc_id", "kind").count()
    )
    assert collect_sorted_tuples(counts) == [(3, "email", 1), (5, "email", 30_000)]


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents_df(spark)
    spans = find_pii(docs)
    assert (
        spans.isEmpty()
        and sorted(collect_by_doc_id(redact(docs, spans))) == EDGE_CASE_IDS
    )
    assert find_pii(docs.limit(0)).isEmpty()
