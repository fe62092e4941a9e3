"""Test CSV reading and writing. All file contents, including the malformed ones, are synthetic."""

import csv
import io
import random
from contextlib import contextmanager
from pathlib import Path

import pytest
from cohortlab.plans import upload_reports
from cohortlab.runtime import run_concurrently, create_local_df
from cohortlab.sources import uploads
from cohortlab.sources.tables import read_files
from tests.helpers import assert_same_rows, read_csv, collect_sorted_tuples
from tests.odd_tables import HEADER, RECORD


def _create_files_df(spark, *bodies, dataset_format=None):
    rows = [
        (file_id, f"{file_id}.csv", dataset_format, body)
        for file_id, body in enumerate(bodies)
    ]
    return create_local_df(
        spark,
        rows,
        "file_id bigint, file_path string, dataset_format string, body string",
    )


def test_parser_matches_stdlib_csv_reader_on_random_input(spark):
    rng = random.Random(0)
    tokens = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "\\", "NA"]
    bodies = [
        "w,x,y,z\n" + "".join(rng.choices(tokens, k=rng.randrange(40)))
        for _ in range(2000)
    ]
    expected = []
    for file_id, body in enumerate(bodies):
        records = [
            record for record in csv.reader(io.StringIO(body, newline="")) if record
        ]
        for record_no, record in enumerate(records[1:], start=1):
            fields = [
                None if field in uploads.MISSING_TOKENS else field
                for field in [*record, "", "", ""][:4]
            ]
            expected.append((file_id, record_no, *fields))
    assert_same_rows(
        collect_sorted_tuples(
            uploads.renamed_records(_create_files_df(spark, *bodies), "wxyz")
        ),
        expected,
    )


@contextmanager
def _override_max_partition_bytes(spark, n_bytes):
    spark.conf.set("spark.sql.files.maxPartitionBytes", n_bytes)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_large_quoted_field_is_not_truncated(spark):
    note = 'line "one",\n' * 100_000
    body = 'note,after\n"' + note.replace('"', '""') + '",lone\rreturn'
    assert collect_sorted_tuples(
        uploads.renamed_records(_create_files_df(spark, body), ["note", "after"])
    ) == [(0, 1, note, "lone\rreturn")]


def test_unreadable_files_are_reported_with_reason(spark, output):
    files_df = _create_files_df(
        spark,
        None,
        "Factor_1\n0.5",
        "Factor_1,Class/ASD\n0.5,1",
        dataset_format="FACTORS",
    )
    assert collect_sorted_tuples(
        upload_reports.load_factor_records(files_df, output)
    ) == [(2, 1, [0.5], [], [], "1")]
    reasons = read_csv(output.entry("unreadable_files.csv")).set_index("file_id").reason
    assert (
        len(reasons) == 2 and "no record" in reasons[0] and "no Class/ASD" in reasons[1]
    )


def test_files_missing_answer_column_are_reported(spark, output):
    files_df = _create_files_df(
        spark, f"{HEADER}\n{RECORD}", f"{HEADER.replace('A3_', 'a3_')}\n{RECORD}"
    )
    assert ("A1_Score", 1, 0, 1.0, None) in collect_sorted_tuples(
        upload_reports.compare_answer_means(files_df, output)
    )
    assert read_csv(output.entry("files_without_answers.csv")).values.tolist() == [
        [1, "1.csv", "A3_Score"]
    ]


@pytest.mark.parametrize("read", [read_files])
def test_files_in_directory_are_parsed_independently(spark, tmp_path, read):
    (tmp_path / "inner").mkdir()
    (tmp_path / "wave 100% #2+3.csv").write_text(
        "\ufeffClass/ASD,age\n0,41\n", encoding="utf-8"
    )
    (tmp_path / "inner" / "bare.csv").write_text(f"17,{RECORD}\n")
    (tmp_path / "nothing.csv").touch()
    files_df = read(spark, str(tmp_path))
    assert collect_sorted_tuples(
        uploads.raw_records(files_df).select("age", "class_asd")
    ) == [("30", "1"), ("41", "0")]
    assert [
        row.file_path.rpartition("/")[2]
        for row in uploads.unreadable_files(files_df).collect()
    ] == ["nothing.csv"]


def test_write_csv_overwrites_and_append_csv_appends(spark, output):
    for size in (3, 2):
        output.write_csv("result.csv", spark.range(size))
        output.append_csv("log.csv", spark.range(size))
    assert sorted(read_csv(output.entry("result.csv")).id) == [0, 1]
    assert sorted(read_csv(output.entry("log.csv")).id) == [0, 0, 1, 1, 2]


def test_concurrent_appends_do_not_interfere_with_each_other_or_other_jobs(
    spark, output
):
    other_job_staging_dir = Path(
        output.entry("log.csv"), "_temporary", "0", "in_progress"
    )
    other_job_staging_dir.mkdir(parents=True)
    run_concurrently(
        spark,
        lambda start: output.append_csv("log.csv", spark.range(start, start + 5)),
        range(0, 40, 5),
    )
    assert (
        sorted(read_csv(output.entry("log.csv")).id) == list(range(40))
        and other_job_staging_dir.exists()
    )
