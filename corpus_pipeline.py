"""Build training batches from raw documents: toxicity filtering, exact and near dedup, decontamination and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. The four filter stages return retained rows unchanged, with all columns. Every stage drops rows with a null
``doc_id`` and treats rows with the same ``doc_id`` as one document. Null and empty texts are never toxic or
contaminated, and count as duplicates of each other. Empty input produces empty output.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm.decontamination import drop_contaminated
from cohortlab.llm.exact_duplicates import drop_exact_duplicates
from cohortlab.llm.near_duplicates import drop_near_duplicates
from cohortlab.llm.packing import explode_batches, pack_batches
from cohortlab.llm.queries import toxicity_model
from cohortlab.llm.tokenizer import Tokenizer
from cohortlab.llm.toxicity import drop_toxic
from cohortlab.session import build_session
from cohortlab.sources.sinks import OutputFolder
from cohortlab.sources.tables import read_table

NEAR_DUPLICATE_PERCENT = 80


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, based on five-word shingle overlap."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_PERCENT)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into batches, returning one row of padded token IDs per batch and slot."""
    return explode_batches(pack_batches(docs, Tokenizer.load()))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage's output is written as Parquet under the stage name and read back by the next stage. The output
    location defaults to a new directory on shared storage.
    """
    output = OutputFolder.given_or_new(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write_table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of Parquet tables")
    parser.add_argument("output", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
