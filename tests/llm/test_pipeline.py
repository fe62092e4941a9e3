"""Tests for each stage of the corpus pipeline. The injected documents are synthetic."""

import random

import pandas as pd
import pytest

import corpus_pipeline
from cohortlab.llm import queries
from cohortlab.llm.tokenizer import Tokenizer
from cohortlab.sources.tables import read_table
from tests.helpers import to_pandas
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    create_edge_case_documents_df,
    random_words,
    table,
)


def test_each_stage_drops_its_injected_document(spark, medium_tables, tmp_path):
    rng = random.Random(0)
    original_words = random_words(rng, 300)
    filler_text = " ".join(random_words(rng, 200))
    injected_docs = {
        10_000: " ".join(original_words),
        10_001: "You idiot. Such trash. A pathetic loser. Stupid clown. "
        + " ".join(random_words(rng, 50)),
        10_002: " ".join(original_words),
        10_003: " ".join(replace_random_words(rng, original_words, 2)),
        10_004: f"{filler_text} {table(medium_tables, 'benchmark').text[0]}",
    }
    docs = pd.concat(
        [
            table(medium_tables, "documents"),
            pd.DataFrame(injected_docs.items(), columns=["doc_id", "text"]),
        ]
    )
    docs.to_parquet(tmp_path / "documents.parquet", index=False)
    for name in ("labels", "benchmark"):
        table(medium_tables, name).to_parquet(tmp_path / f"{name}.parquet")

    packing_plan = to_pandas(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    )
    for (name, _), dropped_id in zip(
        corpus_pipeline.STAGES[:-1], list(injected_docs)[1:], strict=True
    ):
        filtered = pd.read_parquet(tmp_path / "stages" / name)
        assert list(filtered.columns) == list(docs.columns) and len(
            filtered.merge(docs)
        ) == len(filtered) > 0.85 * len(docs)
        assert (set(docs.doc_id) - set(filtered.doc_id)) & set(injected_docs) == {
            dropped_id
        }
        docs = filtered
    assert set(packing_plan.doc_id) == set(docs.doc_id)


def test_written_batches_decode_to_original_documents(spark, small_tables, output):
    tokenizer = Tokenizer.load()
    texts = ["", "a short text", " ".join(random_words(random.Random(0), 3000))]
    packed_df = output.write_table(
        "packing",
        corpus_pipeline.packing(spark, create_documents_df(spark, texts), small_tables),
    )
    rows = packed_df.orderBy("token_start").collect()
    assert len(rows) > len(texts)
    for doc_id, text in enumerate(texts):
        *token_ids, last_token = (
            token
            for row in rows
            if row.doc_id == doc_id
            for token in row.input_ids[: row.n_tokens]
        )
        assert (tokenizer.encoding.decode(token_ids), last_token) == (
            text,
            tokenizer.end_of_text,
        )


@pytest.mark.parametrize(
    ("stage", "report", "is_rejected"),
    [
        (corpus_pipeline.toxicity, queries.toxicity_scores, "predicted = 1"),
        (corpus_pipeline.decontamination, queries.benchmark_leaks, "true"),
    ],
)
def test_per_document_stages_filter_without_join_or_shuffle(
    spark, medium_tables, stage, report, is_rejected
):
    docs_df = read_table(spark, medium_tables, "documents")
    filtered_df = stage(spark, docs_df, medium_tables)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    rejected_ids = set(
        to_pandas(report(spark, medium_tables).filter(is_rejected)).doc_id
    )
    assert "Join" not in plan and "Exchange" not in plan
    assert (
        rejected_ids
        and set(to_pandas(filtered_df).doc_id)
        == set(table(medium_tables, "documents").doc_id) - rejected_ids
    )


@pytest.mark.parametrize(
    ("n_rows", "survivors"), [(99, {-8, 3, 4, 5, 6, 7}), (0, set())]
)
def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, small_tables, output, n_rows, survivors
):
    docs_df = source_df = create_edge_case_documents_df(spark).limit(n_rows)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = output.write_table(name, stage(spark, docs_df, small_tables))
    assert set(to_pandas(docs_df).doc_id) == survivors
