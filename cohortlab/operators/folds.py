"""Cross-validation folds whose training sides are oversampled apart from their validation rows."""

import time
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.draws import DEFAULT_SEED
from cohortlab.functions.sparse import width
from cohortlab.operators.oversampling import mark_as_original, generate_synthetic_rows
from cohortlab.operators.splitting import (
    fold_number,
    with_random_class_rank,
    stratified_split,
)
from cohortlab.runtime import ResultCache, materialize

# The fold that holds nothing out. The final model trains on it.
FULL_TRAIN_FOLD = -1

DEFAULT_RUN_ID = 0
FIT_KEY = ("run_id", "fold")


def _ensure_run_id(rows: DataFrame) -> DataFrame:
    """Rows of many data sets bring their own ``run_id``; those of a single one get the same."""
    run_id = (
        F.col("run_id")
        if "run_id" in rows.columns
        else F.lit(DEFAULT_RUN_ID).cast("bigint")
    )
    return rows.select(run_id.alias("run_id"), "id", "features", "label")


@dataclass(frozen=True)
class Folds:
    """Training rows dealt into folds, with the synthetic rows that balance each fold's training side.

    Every fold is oversampled once, all in the same jobs, and then serves every configuration of every model.
    In ``memo`` the models keep what later fits on the same folds would otherwise compute again.
    """

    rows: DataFrame
    synthetic: DataFrame
    n_folds: int
    seed: int
    seconds_per_fold: float
    memo: ResultCache = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "memo", ResultCache(self.rows.sparkSession))

    @classmethod
    def deal(
        cls, rows: DataFrame, n_folds: int, seed: int = DEFAULT_SEED, refit: bool = True
    ) -> Self:
        """Shuffle rows with ``id``, ``features`` and ``label`` into folds.

        With ``refit`` the whole set is oversampled too, for a final model. 0 folds gives only that.
        """
        ranked = materialize(
            with_random_class_rank(_ensure_run_id(rows), "fold", ["run_id"], seed)
        )
        return cls.of_ranked(ranked, n_folds, seed, refit)

    @classmethod
    def of_ranked(
        cls, rows: DataFrame, n_folds: int, seed: int, refit: bool = True
    ) -> Self:
        """Fold stored rows that already have a ``run_id`` and a random ``class_rank``."""
        training = _explode_folds(
            rows, n_folds, FULL_TRAIN_FOLD if refit else 0
        ).filter(F.col("side") == "train")
        started = time.perf_counter()
        synthetic = materialize(generate_synthetic_rows(training, FIT_KEY, seed))
        return cls(
            rows,
            synthetic,
            n_folds,
            seed,
            (time.perf_counter() - started) / max(n_folds + refit, 1),
        )

    def sides(self) -> DataFrame:
        """Every real row once per ``fold``, on its ``side``: ``validation`` in its own fold, else ``train``."""
        return _explode_folds(self.rows, self.n_folds, 0)

    def resampled(self) -> DataFrame:
        """The :meth:`sides` together with their synthetic rows."""
        added = self.synthetic.filter(F.col("fold") != FULL_TRAIN_FOLD).withColumn(
            "side", F.lit("train")
        )
        return mark_as_original(self.sides()).unionByName(
            added, allowMissingColumns=True
        )

    def balanced(self, *folds: int) -> DataFrame:
        """The oversampled training sides of these folds."""
        real = (
            _explode_folds(self.rows, self.n_folds, FULL_TRAIN_FOLD)
            .filter(F.col("side") == "train")
            .drop("side")
        )
        return real.unionByName(self.synthetic.select(real.columns)).filter(
            F.col("fold").isin(*folds)
        )


def _explode_folds(rows: DataFrame, n_folds: int, first_fold: int) -> DataFrame:
    held_out = F.col("fold") == fold_number(n_folds) if n_folds else F.lit(False)
    folds = F.lit(list(range(first_fold, n_folds))).cast("array<int>")
    side = F.when(held_out, "validation").otherwise("train").alias("side")
    return rows.withColumn("fold", F.explode(folds)).select(
        *FIT_KEY, side, "id", "features", "label"
    )


@dataclass(frozen=True)
class Holdout:
    """Stored rows with their ``split``. Test rows take no part in any fold."""

    rows: DataFrame
    seed: int

    @classmethod
    def draw(
        cls, rows: DataFrame, train_percent: int, seed: int = DEFAULT_SEED
    ) -> Self:
        """Split rows with ``id``, ``features`` and ``label`` in proportion to their classes."""
        return cls(
            materialize(
                stratified_split(_ensure_run_id(rows), train_percent, ["run_id"], seed)
            ),
            seed,
        )

    @property
    def test(self) -> DataFrame:
        """The held-out rows."""
        return self.rows.filter(F.col("split") == "test").select(
            "run_id", "id", "features", "label"
        )

    def folds(self, n_folds: int) -> Folds:
        """Fold and oversample the training rows."""
        return Folds.of_ranked(
            self.rows.filter(F.col("split") == "train"), n_folds, self.seed
        )

    def with_features(self, features: Column) -> Self:
        """The same split with other vectors, such as a selection of slots."""
        return replace(self, rows=self.rows.withColumn("features", features))

    def sizes(self) -> DataFrame:
        """``n_features`` and ``train_samples`` per run."""
        return self.rows.groupBy("run_id").agg(
            F.max(width(self.rows)).cast("bigint").alias("n_features"),
            F.count_if(F.col("split") == "train").alias("train_samples"),
        )
