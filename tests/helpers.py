"""Helpers for building test inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from cohortlab.runtime import create_local_df


def create_vectors_df(spark, vectors, labels=None, ids=None):
    """Create a DataFrame with ``id``, ``features`` and ``label`` columns from arrays."""
    ids = range(len(vectors)) if ids is None else ids
    labels = np.zeros(len(vectors), int) if labels is None else labels
    rows = zip(
        map(int, ids),
        np.asarray(vectors, float).tolist(),
        map(int, labels),
        strict=True,
    )
    return create_local_df(spark, rows, "id bigint, features array<double>, label int")


def to_pandas(df, *sort_cols):
    """Convert a DataFrame to pandas, optionally sorting by the given columns."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def collect_sorted_tuples(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sorted_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_csv(path):
    """Read all CSV part files in a directory into one pandas DataFrame."""
    parts = [pd.read_csv(part) for part in sorted(Path(path).glob("*.csv"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def run_sql(query, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(df, query, data_dir):
    """Assert that a DataFrame has the same columns and rows as the query result, ignoring row order."""
    expected = run_sql(query, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(
        collect_sorted_tuples(df), [tuple(row.values()) for row in expected.to_pylist()]
    )


def assert_same_rows(actual, expected):
    """Assert that two collections of rows are equal within floating-point tolerance, ignoring order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def _sorted_rows(rows):
    def round_floats(value):
        if isinstance(value, list | tuple):
            return [round_floats(item) for item in value]
        return round(value, 6) + 0.0 if isinstance(value, float) else value

    def sort_key(row):
        return repr([value for value in row if isinstance(value, int | str)]), repr(
            round_floats(row)
        )

    return sorted(rows, key=sort_key)


def _is_close(actual, expected):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
