"""Test streaming jobs with out-of-order data, restarts and batch replays."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortlab.queries import streams, streams_sql
from cohortlab.runtime import create_local_df
from cohortlab.streaming.forms import (
    DailyAnswerMeans,
    FormIngest,
    NeighbourScoring,
    ScreeningUpsert,
)
from cohortlab.streaming.runs import RunMonitor
from cohortlab.streaming.tables import BatchTable, UpsertTable
from cohortlab.streaming.uploads import UploadIngest
from tests.helpers import assert_matches_sql, to_pandas, collect_sorted_tuples


@pytest.mark.parametrize(
    ("query", "job", "streamed"),
    [
        (streams.stream_form_ingest, FormIngest, "intake_forms"),
        (streams.stream_screening_upsert, ScreeningUpsert, "intake_forms"),
        (streams.stream_answer_means, DailyAnswerMeans, "intake_forms"),
        (streams.stream_knn_scoring, NeighbourScoring, "intake_forms"),
        (streams.stream_csv_ingest, UploadIngest, "screening_files"),
        (streams.stream_run_metrics, RunMonitor, "holdout_scores"),
    ],
)
def test_job_starts_on_empty_source_and_recovers_from_crash_without_loss_or_duplicates(
    spark, odd_tables, tmp_path, output, monkeypatch, query, job, streamed
):
    tables_dir = shutil.copytree(
        odd_tables, tmp_path / "tables", ignore=shutil.ignore_patterns(f"{streamed}.*")
    )
    source_dir = tables_dir / f"{streamed}.parquet"
    source_dir.mkdir()
    source_table = pq.read_table(Path(odd_tables) / source_dir.name)
    first_indices, second_indices = np.array_split(
        np.random.default_rng(0).permutation(source_table.num_rows), 2
    )
    original_write_batch = job.write_batch

    def crash_before_commit(self, batch_df, batch_id):
        original_write_batch(self, batch_df, batch_id)
        raise RuntimeError("This crash is staged by the test.")

    assert query(spark, str(tables_dir), output.path).isEmpty() == (
        job is not ScreeningUpsert
    )
    pq.write_table(source_table.take(first_indices), source_dir / "first.parquet")
    query(spark, str(tables_dir), output.path)
    pq.write_table(source_table.take(second_indices), source_dir / "second.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged"
    ):
        patch.setattr(job, "write_batch", crash_before_commit)
        query(spark, str(tables_dir), output.path)
    assert_matches_sql(
        query(spark, str(tables_dir), output.path),
        getattr(streams_sql, query.__name__.upper()),
        odd_tables,
    )


def test_forms_are_stored_or_quarantined_by_status(spark, odd_tables, output):
    statuses = to_pandas(
        streams.stream_form_ingest(spark, odd_tables, output.path)
    ).status
    accepted_df, quarantined_df = (
        spark.read.parquet(output.entry(f"{name}_forms"))
        for name in ("accepted", "quarantined")
    )
    assert (
        accepted_df.dropna(subset=["label", "class_asd"]).count()
        == (statuses == "ok").sum()
    )
    assert set(to_pandas(quarantined_df).status) == {"missing", "header", "invalid"}


def test_ingest_log_reconciles_with_stored_record_counts(spark, odd_tables, output):
    def count_rows(table_name):
        return spark.read.parquet(output.entry(table_name)).count()

    ingest_log_pdf = to_pandas(
        streams.stream_csv_ingest(spark, odd_tables, output.path)
    )
    valid_counts = (
        (ingest_log_pdf.n_negative + ingest_log_pdf.n_positive)
        .groupby(ingest_log_pdf.layout)
        .sum()
    )
    assert (count_rows("raw_records"), count_rows("factor_records")) == (
        valid_counts["header"] + valid_counts["headerless"],
        valid_counts["factors"],
    )
    assert (
        count_rows("quarantined_files")
        == ingest_log_pdf.layout.isin(["empty", "rejected"]).sum()
    )


def test_upserts_are_idempotent_and_preserved_across_snapshots(spark, tmp_path):
    def create_df(*rows):
        return create_local_df(spark, rows, "id int, version int")

    table = UpsertTable(
        spark, str(tmp_path), ["id"], [F.desc("version")], batches_per_snapshot=2
    )
    table.start_from(create_df((1, 0), (2, 0)))
    assert collect_sorted_tuples(table.read()) == [(1, 0), (2, 0)]
    for batch_id, batch_df in enumerate(
        [create_df((1, 5), (1, 4)), create_df((3, 1)), create_df((1, 2), (3, 7))]
    ):
        table.upsert(batch_df, batch_id)
        table.upsert(batch_df, batch_id)
    table.start_from(create_df((9, 9)))
    assert table.snapshots.batch_ids() == [-1, 1]
    assert collect_sorted_tuples(table.read()) == [(1, 5), (2, 0), (3, 7)]

    expired_paths = table.superseded(kept_snapshots=1)
    assert [Path(path).name for path in expired_paths] == [
        "batch_id=-1",
        "batch_id=0",
        "batch_id=1",
    ]
    for path in expired_paths:
        shutil.rmtree(path)
    assert collect_sorted_tuples(table.read()) == [(1, 5), (2, 0), (3, 7)]


def test_read_skips_batches_without_success_marker(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    for batch_id in (0, 1):
        table.write(spark.range(1), batch_id)
    (tmp_path / "batch_id=1" / "_SUCCESS").unlink()
    assert collect_sorted_tuples(table.read()) == [(0, 0)]
