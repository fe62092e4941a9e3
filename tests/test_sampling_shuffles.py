"""Test that fold assignment and oversampling avoid shuffling key-derived columns, with no effect on random draws."""

import hashlib
import re

import numpy as np

from cohortlab.functions.draws import DEFAULT_SEED, seeded_hash, uniform
from cohortlab.operators.folds import Folds
from cohortlab.operators.neighbours import build_knn_graph
from cohortlab.operators.oversampling import generate_synthetic_rows
from cohortlab.operators.splitting import with_random_class_rank
from cohortlab.runtime import create_local_df
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_tuples,
    create_vectors_df,
)


def test_folds_do_not_shuffle_derived_columns_and_vector_lookups_reuse_exchange(
    spark, checkpointed, capsys
):
    Folds.deal(
        create_vectors_df(spark, np.c_[np.arange(90)], np.arange(90) < 30),
        3,
        refit=False,
    )
    for df in checkpointed:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    shuffled_columns = set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))
    assert "features" in shuffled_columns and not shuffled_columns & {
        "ticket",
        "gap",
        "distance",
    }
    assert re.search(
        r"ReusedExchange \[.*(start|end)#", get_physical_plan(checkpointed[-1])
    )


def test_class_ranks_follow_hash_order_with_null_and_duplicate_ids(spark):
    ids = [*range(40), 7, 7]
    df = create_local_df(
        spark, [(row_id, 0) for row_id in (*ids, None)], "id bigint, label int"
    )
    sorted_ids = sorted(
        ids,
        key=lambda row_id: hashlib.md5(
            f"{DEFAULT_SEED}:fold:{row_id}".encode()
        ).hexdigest(),
    )
    # The row with a null id takes rank 0 and is dropped from the result.
    assert_same_rows(
        collect_sorted_tuples(
            with_random_class_rank(df, "fold").select("class_rank", "id")
        ),
        list(enumerate(sorted_ids, 1)),
    )
    assert with_random_class_rank(df.limit(0), "fold").isEmpty()


def test_synthetic_row_id_and_gap_are_derived_from_sample_index(spark):
    minority = [(row_id, [float(row_id)], 1) for row_id in range(8)]
    majority = [(row_id, [0.0], 0) for row_id in (*range(8, 30), 8, None)]
    df = create_local_df(
        spark, minority + majority, "id bigint, features array<double>, label int"
    )
    expected_df = spark.range(16).select(
        seeded_hash(DEFAULT_SEED, "synthetic", "id"), uniform(DEFAULT_SEED, "gap", "id")
    )
    assert_same_rows(
        collect_sorted_tuples(generate_synthetic_rows(df).select("id", "gap")),
        collect_sorted_tuples(expected_df),
    )


def test_knn_graph_merges_neighbours_of_duplicate_ids_and_skips_null_ids(spark):
    points = [(1, [0.0]), (1, [10.0]), (2, [3.0]), (3, [11.0]), (None, [50.0])]
    graph_df = build_knn_graph(
        create_local_df(spark, points, "id bigint, features array<double>"), 1
    )
    assert_same_rows(
        collect_sorted_tuples(graph_df.select("id", "neighbour_id", "distance")),
        [(1, 3, 1.0), (2, 1, 3.0), (3, 1, 1.0)],
    )
