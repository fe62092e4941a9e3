"""Output writers. A job overwrites only its own named entries in the output folder."""

import csv
import io
import logging
import uuid
from collections.abc import Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cohortlab.errors import DataError
from cohortlab.runtime import run_concurrently, new_shared_path

logger = logging.getLogger(__name__)

# Spark's defaults would trim values and escape quotes with backslashes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class OutputFolder:
    """A directory of named outputs. Each output is a subdirectory of part files, written in parallel.

    The append-only log is stored in the same directory unless ``log_path`` overrides its location.
    """

    path: str
    log_path: str | None = None

    @classmethod
    def given_or_new(cls, spark: SparkSession, path: str | None) -> Self:
        """Return the output folder at ``path``, defaulting to a unique path in shared storage."""
        folder = cls(str(path) if path else new_shared_path(spark, "output"))
        logger.info("Writing results to %s", folder.path)
        return folder

    def entry(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.path.rstrip('/')}/{name}"

    def entries(self, spark: SparkSession) -> list[str]:
        """List the names of all outputs, including incomplete ones."""
        fs, root = _get_fs_and_path(spark, self.path)
        return (
            [status.getPath().getName() for status in fs.listStatus(root)]
            if fs.exists(root)
            else []
        )

    def is_finished(self, spark: SparkSession, name: str) -> bool:
        """Return whether a table has a ``_SUCCESS`` marker."""
        fs, marker = _get_fs_and_path(spark, f"{self.entry(name)}/_SUCCESS")
        return fs.exists(marker)

    def require_unread(
        self, spark: SparkSession, name: str, input_paths: Iterable[str]
    ) -> None:
        """Raise ``DataError`` if the output path equals or contains one of the job's input paths."""
        target = f"{_get_fs_and_path(spark, self.entry(name))[1]}/"
        if any(
            f"{_get_fs_and_path(spark, path)[1]}/".startswith(target)
            for path in input_paths
        ):
            raise DataError(
                f"{self.entry(name)} is an input of this job; choose another output folder."
            )

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as CSV with a header, overwriting any existing output of that name."""
        _create_writer(df, "overwrite").options(**_CSV_OPTIONS).csv(self.entry(name))

    def write_csvs(self, dfs: Mapping[str, DataFrame]) -> None:
        """Write several independent CSV outputs concurrently."""
        if dfs:
            spark = next(iter(dfs.values())).sparkSession
            run_concurrently(spark, lambda name: self.write_csv(name, dfs[name]), dfs)

    def write_csv_per_key(
        self, name: str, partition_col: str, dfs: Iterable[DataFrame]
    ) -> None:
        """Write CSV partitioned by ``partition_col``, overwriting all partitions. The input schemas may differ."""
        for i, df in enumerate(dfs):
            writer = _create_writer(df, "append" if i else "overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(partition_col).options(**_CSV_OPTIONS).csv(
                self.entry(name)
            )

    def append_csv(self, name: str, df: DataFrame) -> None:
        """Append rows to the CSV log, creating it if needed. Existing rows are unchanged.

        Uses a unique staging directory because Spark's appends share one, so concurrent jobs would lose rows.
        """
        log = OutputFolder(self.log_path or self.entry(name))
        staging_name = f"_staging-{uuid.uuid4().hex}"
        log.write_csv(staging_name, df)
        fs, staging_path = _get_fs_and_path(df.sparkSession, log.entry(staging_name))
        for part in (status.getPath() for status in fs.listStatus(staging_path)):
            target = _get_fs_and_path(df.sparkSession, log.entry(part.getName()))[1]
            if part.getName().startswith("part-") and not fs.rename(part, target):
                raise OSError(f"Could not move {part} into the log.")
        fs.delete(staging_path, True)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write or overwrite a Parquet table and return a DataFrame that reads it back."""
        _create_writer(df, "overwrite").option(_SUCCESS_MARKER_OPTION, True).parquet(
            self.entry(name)
        )
        return df.sparkSession.read.schema(df.schema).parquet(self.entry(name))


def write_csv_file(path: str, df: DataFrame) -> None:
    """Write a small DataFrame as a single CSV file, creating parent directories. Fails if ``path`` is a directory."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([df.columns, *df.collect()])
    fs, target = _get_fs_and_path(df.sparkSession, path)
    with closing(fs.create(target, True)) as stream:
        stream.write(buffer.getvalue().encode())


def is_same_path(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    return _get_fs_and_path(spark, path_a)[1].equals(_get_fs_and_path(spark, path_b)[1])


def _create_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    """Create a writer. Local relations are small, so they are coalesced into a single file."""
    return (df.coalesce(1) if df.isLocal() else df).write.mode(mode)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and the fully qualified path. PySpark has no file listing API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
