"""Streaming jobs that process new and corrected forms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.text import is_header_line, label_status, parse_binary
from cohortlab.functions.times import utc_day
from cohortlab.models.knn import KnnModel
from cohortlab.operators.cleaning import with_label
from cohortlab.operators.neighbours import NeighbourIndex
from cohortlab.operators.preparation import EncodedTable
from cohortlab.operators.profiling import group_means
from cohortlab.questionnaire import (
    ANSWER_MEANS,
    ANSWERS,
    FEATURES,
    KNOWN_COLUMNS,
    LABEL,
)
from cohortlab.runtime import cached, materialize
from cohortlab.sources.datasets import Dataset
from cohortlab.sources.sinks import OutputFolder
from cohortlab.streaming.job import StreamJob
from cohortlab.streaming.tables import BatchTable, UpsertTable


class FormIngest(StreamJob):
    """Deduplicate forms and route them to ``accepted_forms`` if the label is valid, else ``quarantined_forms``."""

    _ENVELOPE = ("submission_id", "screening_id", "site_code", "submitted_at")

    def __init__(self, forms: DataFrame, output: OutputFolder):
        super().__init__(forms, output)
        self.accepted = BatchTable(self.spark, output.entry("accepted_forms"))
        self.quarantined = BatchTable(self.spark, output.entry("quarantined_forms"))

    def transform(self, source: DataFrame) -> DataFrame:
        forms = source.select(*self._ENVELOPE, *KNOWN_COLUMNS).dropDuplicates(
            ["submission_id"]
        )
        return with_label(forms.withColumn("status", label_status()))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.accepted.write(batch_df.filter(F.col("status") == "ok"), batch_id)
            self.quarantined.write(batch_df.filter(F.col("status") != "ok"), batch_id)

    def result(self) -> DataFrame:
        return (
            self.accepted.read()
            .unionByName(self.quarantined.read())
            .select(*self._ENVELOPE, "status", "label")
        )


class ScreeningUpsert(StreamJob):
    """Upsert forms into a copy of the study table, keeping the latest submission for each ID.

    The result is unaffected by arrival order or duplicates, so the job needs no streaming state.
    """

    def __init__(self, forms: DataFrame, output: OutputFolder, screenings: DataFrame):
        super().__init__(forms, output)
        order_by = [
            F.desc_nulls_last("submitted_at"),
            F.desc_nulls_last("submission_id"),
        ]
        self.table = UpsertTable(
            self.spark, output.entry("screenings"), ["id"], order_by
        )
        null_version_cols = {
            "submission_id": F.lit(None).cast("bigint"),
            "submitted_at": F.lit(None).cast("timestamp"),
        }
        self.table.start_from(
            screenings.select("id", *KNOWN_COLUMNS).withColumns(null_version_cols)
        )

    def transform(self, source: DataFrame) -> DataFrame:
        valid_df = source.filter(
            F.col("screening_id").isNotNull()
            & (F.col(LABEL).isNull() | ~is_header_line())
        )
        return valid_df.select(
            F.col("screening_id").alias("id"),
            *KNOWN_COLUMNS,
            "submission_id",
            "submitted_at"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select("id", "submission_id", *KNOWN_COLUMNS)


class DailyAnswerMeans(StreamJob):
    """Maintain the mean of each answer by UTC day and prior diagnosis. Late forms update their submission day."""

    output_mode = "update"
    _KEY = ("submitted_on", "is_autistic")

    def __init__(self, forms: DataFrame, output: OutputFolder):
        super().__init__(forms, output)
        self.table = UpsertTable(
            self.spark, output.entry("daily_answer_means"), self._KEY
        )

    def transform(self, source: DataFrame) -> DataFrame:
        forms = source.withColumns(
            {
                "submitted_on": utc_day("submitted_at"),
                "is_autistic": parse_binary("is_autistic"),
            }
        )
        valid_df = forms.select("submission_id", *self._KEY, *ANSWERS).dropna(
            subset=self._KEY
        )
        means_df = group_means(
            valid_df.dropDuplicates(["submission_id"]), self._KEY, ANSWER_MEANS
        )
        return means_df.withColumnRenamed("n_rows", "n_forms")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class NeighbourScoring(StreamJob):
    """Deduplicate forms and score them by k-nearest-neighbour vote over the labelled rows of the study table.

    Preprocessing is fitted and the study table is indexed before the stream starts.
    """

    def __init__(
        self,
        forms: DataFrame,
        output: OutputFolder,
        study: Dataset,
        n_neighbors: int = 5,
    ):
        super().__init__(forms, output)
        encoded = EncodedTable.fit(study.rows, study.features)
        self.preparation = encoded.preparation
        self.model = KnnModel(NeighbourIndex.build(encoded.labelled, n_neighbors))
        self.scores = BatchTable(self.spark, output.entry("form_scores"))

    def transform(self, source: DataFrame) -> DataFrame:
        forms = source.select("submission_id", *FEATURES).dropDuplicates(
            ["submission_id"]
        )
        return forms.select(
            F.col("submission_id").alias("id"), self.preparation.sparse_vector()
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.write(
            self.model.transform(materialize(batch_df)).withColumnRenamed(
                "id", "submission_id"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.scores.read().drop("batch_id")
