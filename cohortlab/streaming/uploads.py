"""Streaming ingestion of CSV uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.cleaning import filter_labelled_rows, with_label
from cohortlab.runtime import cached, run_concurrently, spread
from cohortlab.sources import uploads
from cohortlab.sources.sinks import OutputFolder
from cohortlab.streaming.job import StreamJob
from cohortlab.streaming.tables import BatchTable


class UploadIngest(StreamJob):
    """Append records with valid labels to ``raw_records`` or ``factor_records``, handling every file layout.

    Empty and rejected files go to ``quarantined_files``, and ``ledger`` logs record counts per file. Each
    upload has a unique ID, so the job is stateless.
    """

    def __init__(self, files: DataFrame, output: OutputFolder):
        super().__init__(files, output)
        self.raw_records = BatchTable(self.spark, output.entry("raw_records"))
        self.factor_records = BatchTable(self.spark, output.entry("factor_records"))
        self.quarantined = BatchTable(self.spark, output.entry("quarantined_files"))
        self.ledger = BatchTable(self.spark, output.entry("ledger"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(spread(batch_df)) as files:
            self.quarantined.write(uploads.unreadable_files(files), batch_id)
            dfs_by_table = {
                self.raw_records: filter_labelled_rows(uploads.raw_records(files)),
                self.factor_records: filter_labelled_rows(
                    uploads.factor_records(files)
                ),
                self.ledger: _build_ingest_log(files),
            }
            run_concurrently(
                self.spark,
                lambda table: table.write(dfs_by_table[table], batch_id),
                dfs_by_table,
            )

    def result(self) -> DataFrame:
        return self.ledger.read().drop("batch_id")


def _build_ingest_log(files: DataFrame) -> DataFrame:
    label = F.col("label")
    count_conditions = {
        "n_negative": label == 0,
        "n_positive": label == 1,
        "n_dropped": label.isNull(),
    }
    records = with_label(uploads.record_labels(files))
    counts = records.groupBy("file_id").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    layouts = uploads.file_layouts(files).select("file_id", "layout")
    return layouts.join(counts, "file_id", "left").fillna(0, list(count_conditions))
