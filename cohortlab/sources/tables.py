"""Batch and streaming readers for the study's Parquet tables and directories of whole files."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.questionnaire import KNOWN_COLUMNS

BATCH_BYTES = 64 * 2**30

# Streams use an explicit schema, so that an unexpected file cannot cause schema drift.
STREAM_SCHEMAS = {
    "intake_forms": (
        "submission_id bigint, screening_id bigint, site_code string, "
        "submitted_at timestamp, received_at timestamp, "
        + ", ".join(f"{name} string" for name in (*KNOWN_COLUMNS, "remarks"))
    ),
    "screening_files": (
        "file_id bigint, file_path string, dataset_format string, received_at timestamp, body string"
    ),
    "holdout_scores": (
        "run_id bigint, case_id bigint, true_label int, predicted_label int, "
        "score double, margin double, scored_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def is_table(path: str) -> bool:
    """Return whether a path refers to a Parquet table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream. A backlog is processed in micro-batches of bounded size."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return reader.parquet(table_path(escaped_dir, "{" + name + "}"))


def read_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each UTF-8 file under a directory as one row, for formats such as XML that must be parsed whole."""
    scan_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    contents_df = scan_df.select(
        normalize_file_uri(F.col("_metadata.file_path")).alias("file_path"),
        F.col("modificationTime").alias("received_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )
    return as_uploads(contents_df, scan_df)


def as_uploads(
    contents_df: DataFrame, scan_df: DataFrame, dataset_format: str | None = None
) -> DataFrame:
    """Convert scanned file contents, keyed by ``file_path``, to the schema of the upload tables.

    ``file_id`` is a hash of the path, so it is stable when other files are added or removed.
    """
    # Scans skip empty files, which must be reported too. Recover them from Spark's file listing, kept in the JVM.
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toSeq()
    paths_jdf = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    paths_df = DataFrame(paths_jdf, spark).select(
        normalize_file_uri(F.col("value")).alias("file_path")
    )
    empty_files_df = paths_df.join(
        contents_df.select("file_path").distinct(), "file_path", "left_anti"
    )
    metadata_cols = {
        "file_id": F.xxhash64("file_path"),
        "dataset_format": F.lit(dataset_format).cast("string"),
    }
    return contents_df.unionByName(
        empty_files_df, allowMissingColumns=True
    ).withColumns(metadata_cols)


def normalize_file_uri(uri: Column) -> Column:
    """Percent-decode a file URI and remove its authority if empty."""
    return F.url_decode(
        F.replace(
            F.regexp_replace(uri, r"^(\w+):///", "$1:/"), F.lit("+"), F.lit("%2B")
        )
    )
