"""Test cluster safeguards: shared checkpoints, broadcast limits, skew handling and column pruning."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortlab import runtime
from cohortlab.operators.curves import ScoreLevels
from cohortlab.operators.neighbours import QUERIES_PER_TASK, NeighbourIndex
from cohortlab.operators.skew import join_salted
from cohortlab.queries import evaluation, graph, preparation, sampling, searches
from cohortlab.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    get_shared_dir,
)
from tests.helpers import get_physical_plan, to_pandas, collect_sorted_tuples


def test_materialize_checkpoints_to_shared_dir_and_truncates_lineage(spark, output):
    materialized_df = materialize(output.write_table("source", spark.range(10)))
    output.write_table("source", spark.range(0))
    assert materialized_df.count() == 10
    assert any(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*/part-*"))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("n_rows", "n_letters", "join"),
    [(10, 1, "BroadcastHashJoin"), (11, 1, "SortMergeJoin"), (2, 999, "SortMergeJoin")],
)
def test_lookup_is_broadcast_only_within_row_and_byte_limits(
    spark, monkeypatch, n_rows, n_letters, join
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(n_rows).select("id", F.lit("x" * n_letters))),
        "id",
    )
    assert join in get_physical_plan(joined_df) and joined_df.count() == n_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_changes_skewed_join_plan_but_not_results(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    skewed_df = spark.range(9000).withColumn("key", join_key)
    lookup_df = spark.range(200).select(
        (F.col("id") % 100).alias("key"), F.col("id").alias("found")
    )
    salted_df = join_salted(skewed_df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df) and collect_sorted_tuples(
        salted_df
    ) == collect_sorted_tuples(skewed_df.join(lookup_df, "key", how))
    assert "_salt" not in get_physical_plan(
        join_salted(skewed_df, spark.range(5), ["id"], how)
    )


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])


def test_single_large_run_is_ranked_across_many_buckets(spark):
    label = (F.col("id") % 2).cast("int")
    score = F.when(F.col("id") % 3 > 0, F.col("id") / 60_000).otherwise(0.5)
    cases_df = (
        spark.range(60_000)
        .select(F.lit(1), "id", label, score)
        .toDF("run_id", "case_id", "true_label", "score")
    )
    assert (
        to_pandas(ScoreLevels.of(cases_df).levels.groupBy("bucket").count())[
            "count"
        ].max()
        < 60_000 / 20
    )


def test_duplicate_vectors_do_not_cause_task_skew(spark):
    duplicates_df = spark.range(50_000).withColumn("features", F.array(F.lit(1.0)))
    index = NeighbourIndex.build(duplicates_df, 5)
    probes_df = duplicates_df.withColumn("cell", F.lit(index.corpus.first().cell))
    assert index.corpus.count() == 5
    assert (
        to_pandas(index._with_shards(probes_df).groupBy("shard").count())["count"].max()
        < 1.1 * QUERIES_PER_TASK
    )


def test_top_configs_applies_group_limit_before_shuffle(spark, small_tables):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_physical_plan(searches.top_configs(spark, small_tables)),
    )


@pytest.mark.parametrize(
    ("query", "columns", "pushed"),
    [
        (sampling.stratified_kfold, "id,class_asd", ""),
        (
            evaluation.confusion_matrix,
            "run_id,case_id,true_label,predicted_label",
            "In(true_label",
        ),
        (graph.kg_class_members, "subj,pred,obj,is_iri", "EqualTo(pred"),
        (
            preparation.one_hot_encode,
            "id,gender,ethnicity,jundice,is_autistic,class_asd",
            "IsNotNull(class_asd",
        ),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, small_tables, query, columns, pushed
):
    plan = re.sub(r"#\d+L?", "", get_physical_plan(query(spark, small_tables)))
    assert set(re.findall(r"FileScan parquet \[(.*?)\]", plan)) == {columns}
    assert all(pushed in filters for filters in re.findall(r"PushedFilters: .*", plan))
