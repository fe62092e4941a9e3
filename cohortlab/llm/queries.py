"""Predefined corpus queries of the form ``query(spark, data_dir)``. Each applies one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.corpus import deduplicate_by_id, select_texts
from cohortlab.llm.decontamination import find_contamination
from cohortlab.llm.exact_duplicates import find_exact_duplicates
from cohortlab.llm.language import fit_language_filter, identify_languages
from cohortlab.llm.license_templates import BASE_PHRASES
from cohortlab.llm.licenses import scan_licenses, word_count
from cohortlab.llm.near_duplicates import find_near_duplicates
from cohortlab.llm.ngram_scores import score_documents
from cohortlab.llm.packing import explode_batches, pack_batches
from cohortlab.llm.personal_data import find_pii
from cohortlab.llm.personal_data_kinds import KINDS
from cohortlab.llm.tokenizer import Tokenizer
from cohortlab.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from cohortlab.llm.urls import ALLOW, BLOCK, Rule, filter_urls, label_pages
from cohortlab.runtime import spread
from cohortlab.sources.tables import read_table

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of them and marking the rest ``held_out``."""
    docs = _spread_documents(spark, data_dir)
    is_held_out = _is_in_fold(1, of=3)
    predictions = identify_languages(
        docs, fit_language_filter(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, base phrase match positions, and all licenses it names or quotes."""
    docs = read_table(spark, data_dir, "documents")
    is_base = F.col("template_no") < len(BASE_PHRASES)
    match_summary = (
        scan_licenses(docs)
        .groupBy("doc_id")
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("start_word"))).alias("first_word"),
            F.max(F.when(is_base, F.col("start_word"))).alias("last_word"),
            F.array_join(
                F.sort_array(F.collect_set(F.when(is_base, F.col("label")))), ","
            ).alias("base_labels"),
            F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
            F.max("similarity").alias("score"),
        )
    )
    word_counts = select_texts(deduplicate_by_id(docs)).select(
        "doc_id", word_count(F.col("text")).alias("n_words")
    )
    return word_counts.join(match_summary, "doc_id", "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's rate of spam or low-quality pages."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, label_pages(pages), URL_RULES)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on 80% of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_in_fold(0, of=5))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its flagged sentences as comma-separated ``start:end`` spans."""
    spans = F.transform(
        "offending",
        lambda sentence: F.concat_ws(":", sentence["start"], sentence["end"]),
    )
    return score_toxicity(
        _spread_documents(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_in_fold(0, of=5).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("offending_sentences"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id of its connected component, at 85% five-word shingle similarity."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch and slot of each document sequence, with a hash of the slot's padded token ids."""
    sequences = explode_batches(
        pack_batches(_spread_documents(spark, data_dir), Tokenizer.load())
    )
    return sequences.withColumn("input_ids_hash", F.xxhash64("input_ids")).drop(
        "input_ids"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: base span counts and digest, and all spans as comma-separated ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents")
    base_kinds = [kind.name for kind in KINDS if kind.is_base]
    rank = F.array_position(F.lit([kind.name for kind in KINDS]), F.col("kind"))
    span = F.struct(
        "start",
        rank.alias("rank"),
        F.concat_ws(":", "kind", "start", "end").alias("text"),
    )
    pii_summary = (
        find_pii(docs)
        .groupBy("doc_id")
        .agg(
            *(
                F.count_if(F.col("is_base") & (F.col("kind") == kind)).alias(
                    f"n_{kind}"
                )
                for kind in base_kinds
            ),
            F.array_join(
                F.sort_array(F.collect_list(F.when(F.col("is_base"), span)))["text"],
                ",",
            ).alias("base"),
            F.array_join(F.sort_array(F.collect_list(span))["text"], ",").alias(
                "spans"
            ),
        )
    )
    report = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(pii_summary, "doc_id", "left")
        .fillna(0)
        .fillna("")
    )
    count_cols = (f"n_{kind}" for kind in base_kinds)
    return report.select(
        "doc_id", *count_cols, F.sha2("base", 256).alias("base_sha256"), "spans"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return score_documents(read_table(spark, data_dir, "documents"))


def _spread_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, given ``of`` folds in total. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
