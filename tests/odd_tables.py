"""Build a copy of the smallest sample tables with synthetic edge-case rows appended."""

import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortlab.questionnaire import CSV_NAMES
from cohortlab.vocabulary import OWL, RDF, RDFS, SCREENING, XSD

HEADER = ",".join(CSV_NAMES.values())
RECORD = "1,0,1,0,1,0,1,0,1,0,30,f,Zephri,no,0,5,0,1"
# Timestamps just after midnight UTC and within the US Pacific daylight saving time (DST) gap.
MIDNIGHT = datetime(2025, 6, 1, 0, 0, 1, tzinfo=UTC)
SKIPPED_HOUR = datetime(2025, 3, 9, 2, 30, 0, 999999, tzinfo=UTC)


def _link(subj, pred, obj):
    return {"subj": subj, "pred": pred, "obj": obj, "is_iri": True, "datatype": None}


def _literal(subj, pred, obj, datatype=None):
    return {
        **_link(subj, SCREENING + pred, obj),
        "is_iri": False,
        "datatype": datatype and XSD + datatype,
    }


def _with_negative_ids(id_column, rows):
    return [{id_column: -i, **row} for i, row in enumerate(rows, start=1)]


def _make_fold_score_rows(run_id, *scores_by_config):
    return [
        {
            "run_id": run_id,
            "config_no": config_no,
            "fold": fold,
            "val_precision": score,
            "train_precision": None,
        }
        for config_no, scores in enumerate(scores_by_config)
        for fold, score in enumerate(scores)
    ]


def _make_holdout_rows(run_id, *predictions):
    return [
        {
            "run_id": run_id,
            "case_id": case_id,
            "true_label": true_label,
            "predicted_label": predicted_label,
            "score": score,
        }
        for case_id, (true_label, predicted_label, score) in enumerate(predictions)
    ]


# Each edge-case row is defined as column overrides applied to its table's first row.
EDGE_CASE_ROWS_BY_TABLE = {
    "screenings": _with_negative_ids(
        "id",
        [
            {"class_asd": "-0", "age": "-0.0", "gender": ""},
            {"class_asd": "1.\r\n", "age": ".5e2", "ethnicity": "\U0001f600"},
            {"class_asd": "1e999", "ethnicity": "\uffee"},
            {"class_asd": "1\u2028", "pdd_parent": "1f"},
            {"class_asd": "", "gender": "a.b`c'\\"},
            {"class_asd": "\tClass/asd\n", "age": "age"},
            *[{"class_asd": label} for label in "01?10?1101101"],
        ],
    ),
    "intake_forms": 2
    * _with_negative_ids(
        "submission_id",
        [
            {
                "age": "1e999",
                "a1_score": "NaN",
                "a2_score": "0x1p3",
                "gender": "",
                "submitted_at": MIDNIGHT,
            },
            {
                "age": "\uff11",
                "a1_score": "1d",
                "a2_score": "Infinity",
                "screening_id": -1,
                "submitted_at": None,
            },
            {
                "screening_id": -2,
                "submitted_at": SKIPPED_HOUR,
                "class_asd": None,
                "is_autistic": "+1",
            },
            {
                "screening_id": -2,
                "submitted_at": SKIPPED_HOUR,
                "site_code": None,
                "is_autistic": "1.0",
            },
            {"screening_id": -2, "submitted_at": MIDNIGHT, "class_asd": " CLASS/ASD"},
        ],
    ),
    "screening_files": _with_negative_ids(
        "file_id",
        [
            {"dataset_format": None, "body": body}
            for body in (
                None,
                "\ufeff\r\n\n",
                HEADER,
                f"\ufeff\n{HEADER},age\r\n{RECORD},99\r\n\r\n1,1\r\n{HEADER}",
                f'id,{HEADER},"two\nlines"\n7,{RECORD},"say ""hi"",\r\nthen"\n8,{RECORD},"NA"',
                f"a,b,{RECORD}\nc,d,{RECORD},extra\n{RECORD}",
                f"short\n{RECORD}\n{HEADER.upper()}",
                HEADER.removesuffix(",Class/ASD") + "\n" + RECORD,
                "Factor_1,id,Factor_1,Class/ASD,Factor_x\n1e0,4,2,1,?\n0.5",
            )
        ]
        + [
            {"dataset_format": "Factors", "body": body}
            for body in ("Factor_1\n1", "Class/ASD\n1\n0", "")
        ],
    ),
    "kg_schema": [],
    "kg_triples": 2
    * [
        _link("newborn", RDFS + "subClassOf", SCREENING + "toddler"),
        _link("newborn", RDF + "type", OWL + "Class"),
        _link("_:anonymous", RDF + "type", OWL + "Class"),
        _link("urn:a/b#c/d", RDF + "type", "newborn"),
        {**_link("urn:a/b#c/d", RDF + "type", "newborn"), "datatype": XSD + "anyURI"},
        *[
            _link("_:all", RDF + "type", SCREENING + name)
            for name in ("senior", "teen", "test", "domanda")
        ],
        *[
            _link(patient, SCREENING + "did_test", "_:all")
            for patient in ("urn:a/b#c/d", "_:all")
        ],
        _link("_:all", SCREENING + "did_test", "urn:a/b#c/d"),
        _link("_:all", SCREENING + "has_question", "_:all"),
        _literal("urn:a/b#c/d", "did_test", "_:all"),
        *[
            _literal("urn:a/b#c/d", "isAutistic", text, "boolean")
            for text in ("1", "true", "True")
        ],
        *[_literal("_:all", "isAutistic", text, "boolean") for text in ("1", "false")],
        _literal("_:all", "Risposta", "0", "boolean"),
        *[_literal("_:all", "NumQuestion", text, "integer") for text in ("1", "01")],
        *[
            _literal("_:all", "Age", text, "integer")
            for text in ("-0", "-1", "+007", "9" * 60, "1\n", "")
        ],
        *[
            _literal("_:all", "Age", text, "positiveInteger")
            for text in ("0", "-0", "010")
        ],
        *[
            _literal("_:all", "Gender", "f", datatype)
            for datatype in (None, "string", "token")
        ],
    ],
    "experiment_runs": _with_negative_ids(
        "run_id",
        [
            {
                "dataset_tag": "\u3000\t",
                "dataset_path": "a/b.c.d//",
                "started_at": SKIPPED_HOUR,
                "fast_mode": False,
            },
            {"dataset_tag": None, "dataset_path": "a/name.", "train_samples": None},
            {"dataset_tag": None, "dataset_path": "/", "dataset_format": "?"},
            {"dataset_tag": "_½ é_", "model_name": "knn"},
        ],
    ),
    "search_configs": [
        {
            "run_id": -1,
            "config_no": 0,
            "params": [("depth", None), ("depth", "none"), (None, "x"), None],
        },
        {"run_id": -1, "config_no": 1, "params": []},
        {"run_id": -1, "config_no": 9},
    ],
    "fold_scores": 2
    * [
        *_make_fold_score_rows(
            -1, (0.1, 0.2, 0.3), (0.3, 0.2, 0.1), (0.9, math.nan), (1.0, 1.5)
        ),
        *_make_fold_score_rows(-2, (0.95, 0.95), (0.0,)),
        *_make_fold_score_rows(-3, (None,)),
        *_make_fold_score_rows(-98, (0.45, 0.55)),
        *_make_fold_score_rows(-99, (0.0, 0.0)),
    ],
    "holdout_scores": 2
    * [
        *_make_holdout_rows(
            -1,
            (1, 1, 1.0),
            (0, 1, -0.0),
            (1, 0, 0.0),
            (1, None, 0.5),
            (0, 0, math.nan),
            (0, 0, 1.5),
        ),
        *_make_holdout_rows(-2, (0, 0, 0.5), (-1, 1, 0.5)),
        *_make_holdout_rows(-99, (1, 1, 0.5), (0, 2, 0.5)),
    ],
    "factor_memberships": [
        {"model_id": -1, "cluster_no": 7, "feature": "AGE", "membership": 0.5},
        {"model_id": -1, "cluster_no": 7, "feature": "age", "membership": 1e-5},
        {"model_id": -1, "cluster_no": 2, "feature": "gender", "membership": 1.0},
    ],
    "ontology_files": _with_negative_ids(
        "file_id", [{"body": body} for body in (None, "", "plain text", "<html/>")]
    ),
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> Path:
    """Copy each table to the target directory with its edge-case rows appended."""
    for name, row_overrides in EDGE_CASE_ROWS_BY_TABLE.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        template_row = table.slice(0, 1).to_pylist()[0]
        extra_rows = [{**template_row, **overrides} for overrides in row_overrides]
        for row in extra_rows if name == "search_configs" else ():
            row["params"] = [_to_param_dict(entry) for entry in row["params"]]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
    return target_dir


def _to_param_dict(entry):
    return (
        dict(zip(("param_name", "param_value"), entry, strict=True))
        if isinstance(entry, tuple)
        else entry
    )
