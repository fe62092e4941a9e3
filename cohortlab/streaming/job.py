"""Base class for streaming jobs.

Rows may be duplicated or arrive arbitrarily late and must still be counted exactly once, so the jobs use no
watermark and keep every seen ID in state. That state outgrows the heap, so it is stored in RocksDB.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlab.sources.sinks import OutputFolder
from cohortlab.streaming.tables import BEFORE_FIRST_BATCH, NothingStoredError

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that updates tables in an output folder and resumes from the checkpoint stored there."""

    output_mode = "append"

    def __init__(self, source: DataFrame, output: OutputFolder):
        self.spark = source.sparkSession
        self.source = source
        self.output = output

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return source

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's output tables."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``. Without one, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(self.source)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                self.output.entry(f"progress/{type(self).__name__}"),
            )
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
        )
        with _session_defaults(self.spark, STATE_SETTINGS):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start().awaitTermination()
        try:
            return self.result()
        except NothingStoredError:
            # No data has arrived yet. Write an empty batch to initialize the table schemas.
            self.write_batch(
                self.spark.createDataFrame([], self.transform(self.source).schema),
                BEFORE_FIRST_BATCH,
            )
            return self.result()
