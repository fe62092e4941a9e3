"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pandas as pd

from cohortlab.runtime import create_local_df

LONG_TEXT = " ".join(f"word{i}" for i in range(120_000))

# Covers null, empty, whitespace-only and very long texts, a null ID, a duplicate row, and two texts with the same ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "a text that comes twice in all"),
    (4, "a text that comes twice in all"),
    (5, "short"),
    (5, "the longer of two texts"),
    (None, "this row has no id"),
    (6, LONG_TEXT),
    (7, "x" * 700_000),
    (-8, "\x00 \U0001f600 İ ß\u2028"),
]
EDGE_CASE_IDS = [-8, 1, 2, 3, 4, 5, 6, 7]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = """
    a b block bucket count kept key kind label length listed_id n n_rows row score shingles site toxic words
""".split()


def create_documents_df(spark, texts):
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def create_edge_case_documents_df(spark):
    """Create a DataFrame from ``EDGE_CASE_ROWS``, adding a null ``lang`` and the ``CONFLICTING_COLUMNS``."""
    rows = [(*row, None, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS]
    string_fields = ", ".join(
        f"{name} string" for name in ("text", "lang", *CONFLICTING_COLUMNS)
    )
    return create_local_df(spark, rows, f"doc_id bigint, {string_fields}")


def collect_by_doc_id(df):
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words varied enough that separate samples are very unlikely to share a shingle."""
    return [
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random substitutions."""
    replacements = dict(
        zip(
            rng.sample(range(len(words)), n_edits),
            random_words(rng, n_edits),
            strict=True,
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def table(data_dir, name):
    """Read a sample table into a pandas DataFrame."""
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")
