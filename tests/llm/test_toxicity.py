"""Tests for toxicity scoring, including held-out accuracy. The insults are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pytest

from cohortlab.llm import queries
from cohortlab.llm.noisy_or import Bags, NoisyOr, fit_noisy_or
from cohortlab.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from cohortlab.runtime import create_local_df
from tests.helpers import to_pandas
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
    random_words,
    table,
)


def _create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def _generate_text(rng, insult=None, n_sentences=10):
    sentences = [" ".join(random_words(rng, 6)) + "." for _ in range(n_sentences)]
    if insult:
        sentences.insert(rng.randrange(n_sentences), insult)
    return " ".join(sentences)


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    insults = [
        f"Zworn{rng.choice(['ix', 'ot', 'ul'])}!" if doc_id % 5 == 0 else None
        for doc_id in range(300)
    ]
    labels = [
        (doc_id, int(insult is not None)) for doc_id, insult in enumerate(insults)
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (5, 0), (999, 1)]
    return create_documents_df(
        spark, [_generate_text(rng, insult) for insult in insults]
    ), _create_labels_df(spark, labels + edge_case_labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    scores = to_pandas(queries.toxicity_scores(spark, tables_dir))
    held_out = scores[scores.held_out].merge(table(tables_dir, "labels"))
    assert (
        len(scores) == len(table(tables_dir, "documents"))
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.9
    assert ((scores.offending_sentences != "") == scores.predicted).all()


def test_held_out_labels_do_not_leak_into_training(spark, medium_tables, tmp_path):
    baseline = to_pandas(queries.toxicity_scores(spark, medium_tables), "doc_id")
    labels = table(medium_tables, "labels")
    labels.loc[labels.doc_id.isin(baseline.doc_id[baseline.held_out]), "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    table(medium_tables, "documents").to_parquet(tmp_path / "documents.parquet")
    assert to_pandas(queries.toxicity_scores(spark, str(tmp_path)), "doc_id").equals(
        baseline
    )


def test_model_trained_on_document_labels_locates_sentence_with_unseen_word_form(
    spark, model
):
    rng = random.Random(1)
    insult = "\U0001f600 Quel ZWORNISH été?"
    texts = [
        _generate_text(rng, insult),
        _generate_text(rng, insult, 40),
        _generate_text(rng, n_sentences=5000),
        "zwornix",
    ]
    rows = collect_by_doc_id(score_toxicity(create_documents_df(spark, texts), model))
    flagged_sentences = [
        [text[span.start : span.end] for span in rows[doc_id].offending]
        for doc_id, text in enumerate(texts)
    ]
    assert (
        flagged_sentences == [[insult], [insult], [], ["zwornix"]]
        and rows[2].score < 0.5
    )


@pytest.mark.parametrize("n_words", [20_000, 200_000])
def test_single_insult_in_long_document_is_flagged_located_and_dropped(
    spark, model, n_words
):
    rng, insult = random.Random(2), "Zwornix!"
    texts = [
        insult,
        _generate_text(rng, insult, n_words // 6 + 1),
        _generate_text(rng, n_sentences=n_words // 6 + 1),
    ]
    docs_df = create_documents_df(spark, texts)
    rows = collect_by_doc_id(score_toxicity(docs_df, model))
    assert rows[1].score >= rows[0].score >= 0.5 > rows[2].score
    (span,) = rows[1].offending
    assert texts[1][span.start : span.end] == insult and span.score == pytest.approx(
        rows[0].offending[0].score
    )
    assert list(collect_by_doc_id(drop_toxic(docs_df, model))) == [2]


def test_weak_cues_accumulate_within_passage_but_not_across_document(spark, model):
    weak_cue_model = replace(
        model, noisy_or=NoisyOr(np.array([-15.0, *[2.0] * 7, 0.0]), -8.0)
    )
    cue = "Zwornix! "
    filler = "Just some plain words. " * 100
    texts = [cue * 4, cue + filler * 50 + cue * 4 + filler * 50, (cue + filler) * 100]
    rows = collect_by_doc_id(
        score_toxicity(create_documents_df(spark, texts), weak_cue_model)
    )
    assert rows[0].score >= 0.5 > rows[2].score and rows[1].score == pytest.approx(
        rows[0].score
    )
    assert [span.start - len(cue + filler * 50) for span in rows[1].offending] == [
        0,
        9,
        18,
        27,
    ]


def test_benign_word_sharing_stem_with_insult_is_not_flagged(spark):
    rng = random.Random(3)
    injected_sentences = ["Zwornix!"] * 60 + ["Zworly."] * 3 + [None] * 237
    labels_df = _create_labels_df(
        spark, [(doc_id, int(doc_id < 60)) for doc_id in range(300)]
    )
    fitted_model = fit_toxicity(
        create_documents_df(
            spark, [_generate_text(rng, sentence) for sentence in injected_sentences]
        ),
        labels_df,
    )
    assert list(
        collect_by_doc_id(
            drop_toxic(
                create_documents_df(spark, ["Zwornix!", "Zworly."]), fitted_model
            )
        )
    ) == [1]


def test_model_fit_on_capped_sample_scores_all_documents(training):
    capped_model = fit_toxicity(*training, max_docs_per_class=25, max_cues=3)
    scores = to_pandas(score_toxicity(training[0], capped_model), "doc_id")
    assert len(capped_model.cues.hashes) == 3 and list(scores.score >= 0.5) == [
        doc_id % 5 == 0 for doc_id in range(300)
    ]


def test_fit_recovers_known_noisy_or_parameters():
    rng = np.random.default_rng(0)
    bags = Bags(
        6000,
        rng.integers(0, 6000, 30_000),
        np.column_stack([np.ones(30_000), rng.normal(size=30_000)]),
    )
    is_positive = (
        rng.random(6000) < NoisyOr(np.array([-4.0, 2.0]), -3.0).scores(bags)[1]
    )
    fitted_model = fit_noisy_or(bags, is_positive, np.zeros(2), np.full(2, -np.inf))
    assert [*fitted_model.weights, fitted_model.leak] == pytest.approx(
        [-4, 2, -3], abs=0.35
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = create_edge_case_documents_df(spark)
    scores = to_pandas(score_toxicity(docs_df, model))
    assert len(scores) == len(EDGE_CASE_ROWS) and scores.score.between(0, 0.5).all()
    assert (
        sorted(collect_by_doc_id(drop_toxic(docs_df, model))) == EDGE_CASE_IDS
        and drop_toxic(docs_df.limit(0), model).isEmpty()
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (4, 0), (6, 0)], [(1, 1), (2, 1), (4, 1), (5, 1)]]
)
def test_fit_with_empty_or_single_class_labels_yields_valid_scores(spark, labels):
    docs_df = create_edge_case_documents_df(spark)
    assert (
        to_pandas(
            score_toxicity(
                docs_df, fit_toxicity(docs_df, _create_labels_df(spark, labels))
            )
        )
        .score.between(0, 1)
        .all()
    )
