"""Streaming metrics for model runs, updated as scored cases arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.scores import (
    CONFUSION_CELLS,
    confusion_counts,
    precision,
    recall,
)
from cohortlab.functions.times import utc_day
from cohortlab.operators.metrics import is_judged
from cohortlab.sources.sinks import OutputFolder
from cohortlab.streaming.job import StreamJob
from cohortlab.streaming.tables import UpsertTable


class RunMonitor(StreamJob):
    """Maintain confusion matrix counts per run and UTC day. Late-arriving cases update the day they were scored on.

    Cumulative metrics are computed at read time, so late data does not require rewriting subsequent days.
    """

    output_mode = "update"
    _KEY = ("run_id", "scored_on")

    def __init__(self, cases: DataFrame, output: OutputFolder, runs: DataFrame):
        super().__init__(cases, output)
        self.runs = runs
        self.table = UpsertTable(
            self.spark, output.entry("daily_run_counts"), self._KEY
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            source.filter(is_judged())
            .select(
                "run_id",
                "case_id",
                utc_day("scored_at").alias("scored_on"),
                "true_label",
                "predicted_label",
            )
            .dropDuplicates(["run_id", "case_id"])
            .groupBy(*self._KEY)
            .agg(*confusion_counts("true_label", "predicted_label"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        # Window partitions stay small: each run has at most one row per day, regardless of its case count.
        cumulative_window = Window.partitionBy("run_id").orderBy("scored_on")
        daily_counts = self.table.read().withColumns(
            {
                f"{cell}_so_far": F.sum(cell).over(cumulative_window)
                for cell in CONFUSION_CELLS
            }
        )
        return daily_counts.join(
            self.runs.select("run_id", "model_name"), "run_id", "left"
        ).select(
            *self._KEY,
            "model_name",
            *CONFUSION_CELLS,
            precision().alias("day_precision"),
            recall().alias("day_recall"),
            precision("tp_so_far", "fp_so_far").alias("running_precision"),
            recall("tp_so_far", "fn_so_far").alias("running_recall"),
        )
