"""Compare the built-in queries with their reference SQL on sample tables extended with edge-case rows."""

import pandas as pd
import pytest

from cohortlab.llm import queries, queries_sql
from tests.helpers import assert_matches_sql
from tests.llm.corpora import table


@pytest.fixture(scope="module")
def awkward_tables(medium_tables, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        None,
        "",
        " \n",
        "cc by nc CC-BY-NC by nc",
        "Apache License,\nVersion 2 under the MIT license",
        "É K İ",
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        "HTTP://Example.NET/en/",
        "x://net",
        "x://org/fr/?a",
        "a://b://c/d#e",
    ]
    for name, id_column, edge_cases in (
        ("documents", "doc_id", {"text": texts}),
        ("pages", "page_id", {"url": urls}),
    ):
        extra_rows = pd.DataFrame(edge_cases)
        extra_rows[id_column] = -1 - extra_rows.index
        pd.concat([table(medium_tables, name), extra_rows]).to_parquet(
            tables_dir / f"{name}.parquet", index=False
        )
    return str(tables_dir)


@pytest.mark.parametrize(
    ("query", "statement", "n_stated"),
    [
        (queries.license_report, queries_sql.BASE_LICENSE_PHRASES_SQL, 6),
        (queries.url_verdicts, queries_sql.LONGEST_URL_RULES_SQL, 4),
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS_SQL, 5),
    ],
    ids=["licences", "urls", "copies"],
)
def test_query_matches_reference_sql(spark, awkward_tables, query, statement, n_stated):
    result_df = query(spark, awkward_tables)
    assert_matches_sql(
        result_df.select(result_df.columns[:n_stated]), statement, awkward_tables
    )
