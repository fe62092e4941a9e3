"""Test that scratch scopes delete intermediate checkpoint and shuffle files on exit and retain results."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlab.runtime import run_concurrently, materialize, scratch


def _list_checkpoints(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))


def _list_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def _materialize_remainder_counts(spark, divisor):
    return materialize(
        spark.range(1000).groupBy((F.col("id") % divisor).alias("remainder")).count()
    )


def test_scratch_cleans_up_only_its_own_files(spark):
    existing_df = _materialize_remainder_counts(spark, 2)
    checkpoints_before = _list_checkpoints(spark)
    shuffle_files_before = _list_shuffle_files(spark)
    with scratch(spark) as retain:
        with scratch(spark) as retain_inner:
            mod3_df, mod5_df = run_concurrently(
                spark,
                lambda divisor: _materialize_remainder_counts(spark, divisor),
                [3, 5],
            )
            union_df = retain_inner(mod3_df.union(mod5_df))
        assert (
            len(_list_checkpoints(spark) - checkpoints_before) == 1
            and not _list_shuffle_files(spark) - shuffle_files_before
        )
        result_df = retain(union_df.union(existing_df))
    assert len(_list_checkpoints(spark) - checkpoints_before) == 1
    assert (existing_df.count(), result_df.count()) == (2, 10)


def test_scratch_cleans_up_on_exception(spark):
    checkpoints_before = _list_checkpoints(spark)
    with pytest.raises(KeyError), scratch(spark):
        raise KeyError(_materialize_remainder_counts(spark, 3))
    assert (
        not _list_checkpoints(spark) - checkpoints_before
        and _materialize_remainder_counts(spark, 4).count() == 4
    )
