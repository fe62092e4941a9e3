"""Parquet tables written by streaming micro-batches.

Each batch is written to its own partition directory. A batch replayed after a restart overwrites only that
partition, so writes are idempotent and no rows are lost or duplicated.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.windows import top_per_group
from cohortlab.sources.sinks import OutputFolder

BEFORE_FIRST_BATCH = -1
BATCHES_PER_SNAPSHOT = 32


class NothingStoredError(LookupError):
    """Raised when reading a table that has no committed batches, and therefore no schema."""


class BatchTable:
    """An append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = OutputFolder(path)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return it read back from storage."""
        return self.folder.write_table(_batch_partition_name(batch_id), df)

    def batch_ids(self, after: float = -math.inf) -> list[int]:
        """Return committed batch IDs in ascending order, optionally only those greater than ``after``."""
        return sorted(self._finished_from_last(after))

    def last_batch_id(self) -> int | None:
        """Return the latest committed batch ID, or ``None`` if there is none."""
        return next(self._finished_from_last(-math.inf), None)

    def paths(self, batch_ids: Sequence[int]) -> list[str]:
        """Return the partition paths for the given batches."""
        return [
            self.folder.entry(_batch_partition_name(batch_id)) for batch_id in batch_ids
        ]

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), including the ``batch_id`` partition column."""
        if not (
            paths := self.paths(self.batch_ids() if batch_ids is None else batch_ids)
        ):
            raise NothingStoredError(f"{self.folder.path} has no finished batch.")
        return self.spark.read.option("basePath", self.folder.path).parquet(*paths)

    def _finished_from_last(self, after: float) -> Iterator[int]:
        partition_names = (
            name
            for name in self.folder.entries(self.spark)
            if name.startswith(_batch_partition_name(""))
        )
        started_ids = sorted(
            (
                int(name.removeprefix(_batch_partition_name("")))
                for name in partition_names
            ),
            reverse=True,
        )
        return (
            batch_id
            for batch_id in started_ids
            if batch_id > after
            and self.folder.is_finished(self.spark, _batch_partition_name(batch_id))
        )


def _batch_partition_name(batch_id: int | str) -> str:
    return f"batch_id={batch_id}"


class UpsertTable:
    """A merge-on-read table with one row per key, chosen by ``precedence`` and then by latest batch.

    Rewriting a large table for every batch is too expensive, so each batch only appends its changes.
    Reads merge recent changes into the latest snapshot, and the two are periodically compacted into a
    new snapshot. Older snapshots and changes are no longer read; :meth:`superseded` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        precedence: Sequence[Column] = (),
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self.snapshots = BatchTable(spark, f"{path}/snapshots")
        self.changes = BatchTable(spark, f"{path}/changes")
        self.key = list(key)
        self.precedence = precedence
        self.batches_per_snapshot = batches_per_snapshot

    def start_from(self, initial_df: DataFrame) -> None:
        """Write the initial snapshot, unless a snapshot already exists from an earlier run."""
        if self.snapshots.last_batch_id() is None:
            self.snapshots.write(initial_df, BEFORE_FIRST_BATCH)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and replace existing rows where the incoming row takes precedence."""
        self.changes.write(
            self._winners(updates_df.withColumn("batch_id", F.lit(batch_id))), batch_id
        )
        if (
            (batch_id + 1) % self.batches_per_snapshot == 0
            and batch_id != self.snapshots.last_batch_id()
        ):
            self.snapshots.write(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Return the current table state. Snapshot rows are re-ranked only if their key appears in later changes."""
        snapshot_id = self.snapshots.last_batch_id()
        if snapshot_id is None:
            return self._winners(self.changes.read())
        snapshot = self.snapshots.read([snapshot_id])
        if not (change_batch_ids := self.changes.batch_ids(after=snapshot_id)):
            return snapshot.drop("batch_id")
        changes = self.changes.read(change_batch_ids)
        merge_candidates = snapshot.join(changes, self.key, "left_semi").unionByName(
            changes
        )
        return (
            snapshot.join(changes, self.key, "left_anti")
            .drop("batch_id")
            .unionByName(self._winners(merge_candidates))
        )

    def superseded(self, kept_snapshots: int = 2) -> list[str]:
        """Return paths that are safe to expire because reads from the last ``kept_snapshots`` snapshots skip them."""
        if kept_snapshots < 1:
            raise ValueError("The last snapshot is always needed.")
        snapshot_ids = self.snapshots.batch_ids()
        oldest_retained_id = min(snapshot_ids[-kept_snapshots:], default=-math.inf)
        compacted_ids = [
            batch_id
            for batch_id in self.changes.batch_ids()
            if batch_id <= oldest_retained_id
        ]
        return self.snapshots.paths(
            snapshot_ids[:-kept_snapshots]
        ) + self.changes.paths(compacted_ids)

    def _winners(self, df: DataFrame) -> DataFrame:
        return top_per_group(
            df, self.key, [*self.precedence, F.desc("batch_id")], 1
        ).drop("place", "batch_id")
