"""End-to-end CLI tests using realistic input files."""

from pathlib import Path

import pandas as pd
import pytest

from cohortlab.cli import EXIT_EXPERIMENT_FAILED_BASE, EXIT_DATA_ERROR, main
from cohortlab.questionnaire import CSV_NAMES
from tests.helpers import read_csv

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def cohort(small_tables):
    return pd.read_parquet(Path(small_tables) / "screenings.parquet")[
        list(CSV_NAMES)
    ].rename(columns=CSV_NAMES)


def _run_cli(command, input_path, output_path, *options):
    return main(
        [command, str(input_path), "--output", str(output_path), *map(str, options)]
    )


def _extract_table_files(table_path, output_dir):
    output_dir.mkdir()
    for row in pd.read_parquet(table_path).dropna(subset="body").itertuples():
        (output_dir / f"file{row.file_id}").write_text(
            row.body, encoding="utf-8", newline=""
        )
    return output_dir


def test_experiment_on_factors_from_headerless_csv_is_reproducible(
    cohort, tmp_path, capsys
):
    cohort.to_csv(tmp_path / "cohort.csv", header=False)
    assert (
        _run_cli(
            "factors", tmp_path / "cohort.csv", tmp_path, "--fewest", 2, "--most", 2
        )
        == 0
    )
    assert (
        _run_cli("factors", tmp_path / "factors.csv", tmp_path, "--fewest", 2)
        == EXIT_DATA_ERROR
    )
    assert "is an input" in capsys.readouterr().err
    options = (
        "--model",
        "knn",
        "--format",
        "factors",
        "--tag",
        "wave #2",
        "--train-percent",
        80,
    )
    for _ in range(2):
        assert (
            _run_cli(
                "experiment",
                tmp_path / "factors.csv",
                tmp_path,
                *options,
                "--log",
                tmp_path / "log",
            )
            == 0
        )
    assert len(read_csv(tmp_path / "knn_experiment_results_wave_2.csv")) == 20
    log = read_csv(tmp_path / "log" / "experiments_summary.csv").drop(
        columns="timestamp"
    )
    assert len(log) == 2 and log.iloc[0].equals(log.iloc[1])
    assert (log.dataset_format[0], log.train_samples[0]) == (
        "factors",
        log.n_samples[0] * 80 // 100,
    )


def test_exit_code_reports_invalid_data_and_first_failed_experiment(
    cohort, tmp_path, capsys
):
    cohort.groupby("Class/ASD").head(5).iloc[1:].to_csv(
        tmp_path / "tiny.csv", index=False
    )
    assert (
        _run_cli("experiment", tmp_path / "tiny.csv", tmp_path, "--model", "svm")
        == EXIT_DATA_ERROR
    )
    assert "oversampling needs at least 6" in capsys.readouterr().err
    cohort[cohort["Class/ASD"] == "0"].to_csv(tmp_path / "one_class.csv", index=False)
    assert (
        _run_cli("study", tmp_path / "one_class.csv", tmp_path)
        == EXIT_EXPERIMENT_FAILED_BASE
    )
    assert "KNN on raw data failed" in capsys.readouterr().err


def test_trained_model_scores_another_table(small_tables, tmp_path):
    assert (
        _run_cli(
            "train",
            f"{small_tables}/screenings.parquet",
            tmp_path / "model",
            "--exclude",
            "screening_score",
        )
        == 0
    )
    forms_path = f"{small_tables}/intake_forms.parquet"
    assert _run_cli("score", forms_path, tmp_path, "--model", tmp_path / "model") == 0
    scores = pd.read_parquet(tmp_path / "form_scores.parquet")
    assert sorted(scores.submission_id) == sorted(
        set(pd.read_parquet(forms_path).submission_id)
    )


@pytest.mark.parametrize(
    ("command", "table", "result"),
    [
        ("load-csv", "screening_files", "raw_records.parquet"),
        ("audit-flag", "screening_files", "flag_audit.csv"),
        ("answer-means", "screening_files", "answer_means.csv"),
        ("load-rdf", "ontology_files", "statements.parquet"),
        ("ontology", "ontology_files", "ontology_report.csv"),
    ],
)
def test_directory_and_table_inputs_produce_same_row_count(
    small_tables, tmp_path, command, table, result
):
    table_path = f"{small_tables}/{table}.parquet"
    assert _run_cli(command, table_path, tmp_path / "from_table") == 0
    assert (
        _run_cli(
            command,
            _extract_table_files(table_path, tmp_path / "files"),
            tmp_path / "from_folder",
        )
        == 0
    )
    read_result = read_csv if result.endswith(".csv") else pd.read_parquet
    assert (
        len(read_result(tmp_path / "from_folder" / result))
        == len(read_result(tmp_path / "from_table" / result))
        > 0
    )


def test_audit_graph_and_stream_commands_write_output_tables(odd_tables, tmp_path):
    schema_args = ("--schema", f"{odd_tables}/kg_schema.parquet")
    assert (
        _run_cli(
            "audit-graph", f"{odd_tables}/kg_triples.parquet", tmp_path, *schema_args
        )
        == 0
    )
    assert [
        len(read_csv(report_path)) > 0
        for report_path in tmp_path.glob("*_violations.csv")
    ] == [True] * 4
    assert (
        _run_cli("stream", odd_tables, tmp_path, "--job", "forms", "--batch-bytes", 1)
        == 0
    )
    assert len(pd.read_parquet(tmp_path / "accepted_forms")) > 0


def test_search_costs_writes_to_custom_output_paths(small_tables, tmp_path):
    results_path = tmp_path / "new" / "neighbours.csv"
    log_path = tmp_path / "elsewhere" / "runs.csv"
    options = (
        "--results",
        f"knn={results_path}",
        "--log",
        log_path,
        "--parallelism",
        12,
        "forest=4",
        "--max-training-rows",
        100,
    )
    assert (
        _run_cli(
            "search-costs", f"{small_tables}/screenings.parquet", tmp_path, *options
        )
        == 0
    )
    costs = read_csv(tmp_path / "search_costs.csv")
    results = pd.read_csv(results_path)
    assert costs.model_name.value_counts().to_dict() == {
        "KNN": 20,
        "SVM": 4,
        "RandomForest": 4,
    }
    assert (costs[["mean_fit_time", "mean_score_time"]] > 0).all(axis=None)
    assert list(costs.param_max_depth.dropna()) == [16, 16]
    assert sorted(read_csv(log_path).model) == sorted(set(costs.model_name))
    assert list(results.param_n_neighbors[:4]) == [3, 3, 5, 5]
    assert list(results.mean_test_score) == list(costs.mean_val[:20])
    assert {"param_metric", "split2_test_score", "std_fit_time", "test_auc"} <= set(
        results
    )


def test_study_appends_to_log_outside_output_directory(cohort, tmp_path):
    cohort[["A1_Score", "screening_score", "Class/ASD"]].to_csv(
        tmp_path / "narrow.csv", index=False
    )
    options = ("--log", tmp_path / "log", "--max-training-rows", 50)
    assert (
        _run_cli("study", tmp_path / "narrow.csv", tmp_path / "output", *options)
        == EXIT_EXPERIMENT_FAILED_BASE + 3
    )
    assert len(read_csv(tmp_path / "log" / "experiments_summary.csv")) == 3


def test_results_file_cannot_overwrite_input(cohort, tmp_path):
    cohort.to_csv(path := tmp_path / "cohort.csv")
    assert (
        _run_cli("experiment", path, tmp_path, "--model", "knn", "--results", path)
        == EXIT_DATA_ERROR
    )


def test_graph_round_trip_drops_invalid_cells(tmp_path):
    valid_cells = {
        "age": " 3.0e1",
        "gender": "f ",
        "ethnicity": " x",
        "jundice": "YES",
        "is_autistic": "no",
    }
    invalid_cells = {
        "a2_score": "2",
        "age": "7.5",
        "gender": "female",
        "ethnicity": None,
        "jundice": "true",
    }
    rows = [
        {"id": row_id, **dict.fromkeys(CSV_NAMES, "1"), **cells}
        for row_id, cells in enumerate((valid_cells, invalid_cells))
    ]
    pd.DataFrame(rows).to_parquet(tmp_path / "screenings.parquet")
    assert _run_cli("populate-graph", tmp_path / "screenings.parquet", tmp_path) == 0
    assert (
        _run_cli("tabulate-graph", tmp_path / "respondent_statements.parquet", tmp_path)
        == 0
    )
    actual = (
        pd.read_parquet(tmp_path / "graph_screenings.parquet")
        .sort_values("patient")
        .iloc[:, 3:]
    )
    expected = [[30, "F", " x", 1, 0, 10, 1], [None, None, None, None, 1, None, 1]]
    assert actual.astype(object).where(actual.notna(), None).values.tolist() == expected
    assert set(
        read_csv(tmp_path / "unfit_cells.csv").query("n_unfit == 1").column_name
    ) == set(invalid_cells) - {"ethnicity"}


def test_threshold_selection_accepts_exact_recall_and_breaks_ties_by_lowest_threshold(
    tmp_path,
):
    labels = [1] * 9 + [0] * 5 + [1] + [0, 1, 0, 1]
    scores = [1 - case_id / 20 for case_id in range(19)]
    cases = pd.DataFrame(
        {
            "run_id": [1] * 15 + [2] * 4,
            "case_id": range(19),
            "true_label": labels,
            "score": scores,
        }
    )
    cases.to_parquet(tmp_path / "cases.parquet")
    for recall in (0.9, 0.5):
        assert (
            _run_cli(
                "thresholds", tmp_path / "cases.parquet", tmp_path, "--recall", recall
            )
            == 0
        )
        confusion_counts = read_csv(tmp_path / "thresholds.csv")[
            ["tn", "fp", "fn", "tp"]
        ]
        assert confusion_counts.values.tolist() == [[5, 0, 1, 9], [0, 2, 0, 2]]
