"""Test numeric parsing, label validation, column type inference and feature encoding."""

import logging

import pytest
from pyspark.sql import functions as F

from cohortlab.errors import DataError
from cohortlab.functions.text import number
from cohortlab.functions.sparse import as_dense
from cohortlab.operators.cleaning import LabelCounts, count_labels
from cohortlab.operators.preparation import EncodedTable, FeatureEncoder, encode_per_key
from cohortlab.operators.profiling import (
    approximate_cardinalities,
    infer_column_types,
    pivot_group_means,
)
from cohortlab.queries.preparation import feature_dictionary, prepare_features
from cohortlab.runtime import create_local_df
from tests.helpers import collect_sorted_tuples

VALID_NUMERIC_STRINGS = {
    "1": 1,
    "01": 1,
    "+1": 1,
    "1.": 1,
    ".5": 0.5,
    "-2E-1": -0.2,
    " 7\t\r\n": 7,
    "-0": 0,
}
INVALID_NUMERIC_STRINGS = [
    "",
    " ",
    "?",
    "1f",
    "3d",
    "7,5",
    "0x1A",
    "NaN",
    "inf",
    "true",
    "1e999",
    "1 1",
    ".",
    "\uff11",
    "1\x0b",
]


def test_number_parses_only_finite_decimals(spark):
    strings_df = create_local_df(
        spark,
        zip([*VALID_NUMERIC_STRINGS, *INVALID_NUMERIC_STRINGS, None]),
        "text string",
    )
    parsed = dict(
        collect_sorted_tuples(strings_df.select("text", number("text").alias("number")))
    )
    assert parsed == {
        **VALID_NUMERIC_STRINGS,
        **dict.fromkeys([*INVALID_NUMERIC_STRINGS, None]),
    }


def test_dropped_rows_are_counted_and_logged(spark, caplog):
    df = create_local_df(
        spark,
        zip(["1", "0", "1.0", "2", "YES", None, " class/ASD"]),
        "class_asd string",
    )
    with caplog.at_level(logging.WARNING):
        assert count_labels(df) == LabelCounts(ok=3, missing=1, header=1, invalid=2)
    assert "Dropping 4 rows" in caplog.text


@pytest.fixture
def raw(spark):
    rows = [
        ("2", None, "m", "1"),
        ("2.0", None, None, "2"),
        ("1", None, "f", "?"),
        ("+1", None, "Z", None),
    ]
    return create_local_df(
        spark,
        [*rows, (None,) * 4],
        "tied string, blank string, `a.b``c` string, stray string",
    )


def test_encodes_numeric_columns_first_then_categories_in_code_point_order(raw):
    encoder = FeatureEncoder.fit(raw, raw.columns)
    assert encoder.fill_values == {"tied": 1, "blank": 0}
    assert encoder.categories == {"a.b`c": ["Z", "f", "m"], "stray": ["1", "2", "?"]}
    assert [row.features for row in raw.select(encoder.vector()).collect()] == [
        [2, 0, 0, 0, 1, 1, 0, 0],
        [2, 0, 0, 0, 0, 0, 1, 0],
        [1, 0, 0, 1, 0, 0, 0, 1],
        [1, 0, 1, 0, 0, 0, 0, 0],
        [1, 0, 0, 0, 0, 0, 0, 0],
    ]


def test_encoder_round_trips_through_storage(spark, raw, output):
    encoder = FeatureEncoder.fit(raw, raw.columns)
    assert (
        FeatureEncoder.from_dictionary(
            output.write_table("dictionary", encoder.dictionary(spark))
        )
        == encoder
    )


def test_high_cardinality_is_rejected_only_when_limit_is_set(raw):
    assert len(FeatureEncoder.fit(raw, ["tied", "stray"]).categories["stray"]) > 2
    with pytest.raises(DataError, match="exclude stray"):
        FeatureEncoder.fit(raw, ["tied", "stray"], max_indicators=2)


def test_sparse_vectors_match_dense_and_store_only_nonzero_values(spark):
    column_exprs = {
        "code": F.when(F.col("id") % 7 > 0, F.concat(F.lit("é"), "id")),
        "age": (F.col("id") % 3).cast("string"),
    }
    df = spark.range(300).withColumns(column_exprs)
    encoder = FeatureEncoder.fit(df.filter("id < 250"), list(column_exprs))
    encoded_df = df.select("id", encoder.sparse_vector())
    assert collect_sorted_tuples(as_dense(encoded_df)) == collect_sorted_tuples(
        df.select("id", encoder.vector())
    )
    for row in encoded_df.collect():
        assert len(row.features.slots) == (row.id % 3 > 0) + (
            row.id % 7 > 0 and row.id < 250
        )


def test_columns_of_empty_table_are_profiled(raw):
    empty_df = raw.limit(0)
    assert collect_sorted_tuples(infer_column_types(empty_df, ["tied"])) == [
        ("tied", 0, 0, "numeric")
    ]
    assert FeatureEncoder.fit(empty_df, ["tied"]).fill_values == {"tied": 0}
    assert collect_sorted_tuples(
        pivot_group_means(empty_df, F.col("stray"), ["1"], ["tied"])
    ) == [("tied", 0, None)]


def test_vector_metadata_contains_feature_names(spark, small_tables):
    names = [
        row.encoded_name for row in feature_dictionary(spark, small_tables).collect()
    ]
    assert (
        prepare_features(spark, small_tables).schema["features"].metadata["names"]
        == names
    )


def test_feature_named_label_does_not_collide_with_label_column(spark):
    df = create_local_df(
        spark, [(1, "7", "0")], "id bigint, label string, class_asd string"
    )
    assert collect_sorted_tuples(
        as_dense(EncodedTable.fit(df, ["label"]).labelled)
    ) == [(1, [7], 0)]


def test_each_dataset_is_encoded_independently(spark):
    rows = [
        (1, 1, ["3", "b"]),
        (1, 2, [None, "a"]),
        (1, 3, ["5", None]),
        (2, 1, ["?"]),
        (2, 2, ["3"]),
    ]
    encoded_df = as_dense(
        encode_per_key(
            create_local_df(spark, rows, "file int, id int, texts array<string>"),
            "file",
        )
    )
    assert collect_sorted_tuples(encoded_df) == [
        (1, 1, [3, 0, 1]),
        (1, 2, [3, 1, 0]),
        (1, 3, [5, 0, 0]),
        (2, 1, [0, 1]),
        (2, 2, [1, 0]),
    ]


def test_cardinalities_are_estimated_within_five_percent(spark):
    df = spark.range(90_000).select(
        F.when(F.col("id") % 3 > 0, "large").alias("site"),
        F.col("id").cast("string").alias("wide"),
        F.lit("").alias("blank"),
        F.lit(None).cast("string").alias("absent"),
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(
            approximate_cardinalities(df, "site", df.columns[1:])
        )
    }
    expected = {}
    for group_key, n_distinct in {
        (False, "large"): 60_000,
        (False, None): 30_000,
        (True, None): 90_000,
    }.items():
        expected |= {
            (*group_key, "wide"): n_distinct,
            (*group_key, "blank"): 1,
            (*group_key, "absent"): 0,
        }
    assert estimates == pytest.approx(expected, rel=0.05)
