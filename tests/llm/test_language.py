"""Tests for language identification: held-out accuracy and language filter invariants."""

import random

import numpy as np
import pytest

from cohortlab.errors import DataError
from cohortlab.llm import language, queries
from cohortlab.llm.language import (
    LanguageFilter,
    fit_language_filter,
    identify_languages,
)
from cohortlab.runtime import create_local_df
from tests.helpers import to_pandas, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    random_words,
    table,
)


def _create_labelled_df(spark, rows):
    return create_local_df(
        spark, [(0, *row) for row in rows], "doc_id bigint, lang string, text string"
    )


def test_predicts_language_of_held_out_documents(spark, medium_tables):
    docs = table(medium_tables, "documents")
    predictions = to_pandas(queries.language_predictions(spark, medium_tables)).merge(
        docs
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == len(docs) and predictions.score.between(0, 1).all()
    assert (
        len(held_out) > len(docs) / 4
        and (held_out.lang_pred == held_out.lang).mean() > 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    baseline = to_pandas(queries.language_predictions(spark, small_tables), "doc_id")
    docs = table(small_tables, "documents").sort_values("doc_id", ignore_index=True)
    docs.assign(
        lang=docs.lang.mask(baseline.held_out, "xx"), source="other"
    ).to_parquet(tmp_path / "documents.parquet")
    assert to_pandas(
        queries.language_predictions(spark, str(tmp_path)), "doc_id"
    ).equals(baseline)


def test_supports_multi_byte_language_masks(spark):
    rng = random.Random(0)

    def generate_text(lang_index):
        return " ".join(
            "".join(chr(0x4E00 + 4 * lang_index + rng.randrange(6)) for _ in range(4))
            for _ in range(60)
        )

    model = fit_language_filter(
        _create_labelled_df(spark, [(f"l{i:02d}", generate_text(i)) for i in range(20)])
    )
    predictions = to_pandas(
        identify_languages(
            create_documents_df(spark, map(generate_text, range(20))), model
        ),
        "doc_id",
    )
    assert len(model.masks) == 3 and list(predictions.lang_pred) == list(
        model.languages
    )


def test_scores_correct_for_false_positives_in_saturated_filter():
    bits = np.random.default_rng(0).random((2**16, 8)) < [0.9, 0.1, 0, 0, 0, 0, 0, 0]
    model = LanguageFilter(
        ("full", "sparse"), (4, 5), np.packbits(bits, axis=1, bitorder="little").T
    )
    assert model.false_positive_rates == pytest.approx([0.9**3, 0.1**3], abs=0.01)
    assert model.shares([" ".join(random_words(random.Random(0), 5000))])[
        0
    ] == pytest.approx([0, 0], abs=0.06)


def test_handles_edge_case_rows_and_ties(spark):
    model = fit_language_filter(
        _create_labelled_df(
            spark, [("b", "text"), ("a", "text"), (None, "short"), ("c", None)]
        )
    )
    rows = identify_languages(create_edge_case_documents_df(spark), model).collect()
    assert model.languages == ("a", "b") and len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row.lang_pred == ("und" if row.doc_id in (1, 2, 3) else "a") for row in rows
    )
    assert collect_sorted_tuples(
        identify_languages(create_documents_df(spark, ["12 + 3 \u0301"]), model)
    ) == [(0, "und", 0.0)]


def test_handles_unlabelled_training_data_and_empty_input(spark):
    model = fit_language_filter(create_edge_case_documents_df(spark))
    assert collect_sorted_tuples(
        identify_languages(create_documents_df(spark, ["words"]), model)
    ) == [(0, "und", 0.0)]
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


def test_too_many_languages_raises_data_error(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(DataError, match="more than 1"):
        fit_language_filter(_create_labelled_df(spark, [("a", "x"), ("b", "y")]))
