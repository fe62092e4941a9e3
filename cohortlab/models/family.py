"""The interface that classifiers implement for tuning and evaluation."""

import itertools
import time
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.scores import confusion_counts
from cohortlab.operators.folds import FIT_KEY, Folds

Config = Mapping[str, Any]
Grid = Mapping[str, Sequence]

COUNTS_SCHEMA = "run_id bigint, fold int, side string, config_no int, tn bigint, fp bigint, fn bigint, tp bigint"


class SearchTimer:
    """Tracks elapsed seconds in a hyperparameter search. Time shared by several fits is split equally among them."""

    def __init__(self) -> None:
        self._charges = []

    def charge(
        self,
        phase: str,
        seconds: float,
        folds: Iterable[int],
        config_numbers: Iterable[int],
    ) -> None:
        """Record time spent in a phase (``fit`` or ``score``) for the given folds and configurations."""
        self._charges.append((phase, seconds, list(folds), list(config_numbers)))

    @contextmanager
    def timing(
        self, phase: str, folds: Iterable[int], config_numbers: Iterable[int]
    ) -> Iterator[None]:
        """Record the elapsed time of the enclosed block."""
        start_time = time.perf_counter()
        yield
        self.charge(phase, time.perf_counter() - start_time, folds, config_numbers)

    def seconds(self, phase: str, n_folds: int, n_configs: int) -> np.ndarray:
        """Return the seconds each fit spent in a phase, as an array of shape ``(n_folds, n_configs)``."""
        durations = np.zeros((n_folds, n_configs))
        for recorded_phase, seconds, folds, config_numbers in self._charges:
            if recorded_phase == phase:
                durations[np.ix_(folds, config_numbers)] += seconds / (
                    len(folds) * len(config_numbers)
                )
        return durations


class Classifier(Protocol):
    """A fitted model."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score`` (the probability of class 1) and ``prediction``."""


class Family(ABC):
    """A model family, with its default training percentage and its fast and full hyperparameter grids."""

    name: str
    train_percent: int = 75
    fast_grid: Grid
    full_grid: Grid

    @property
    def default(self) -> Config:
        """The configuration to use without tuning."""
        return self.configs(fast=True)[0]

    def configs(self, fast: bool) -> list[Config]:
        """Return all grid combinations, with the last parameter varying fastest. The index is the ``config_no``."""
        grid = self.fast_grid if fast else self.full_grid
        return [
            dict(zip(grid, values, strict=True))
            for values in itertools.product(*grid.values())
        ]

    def cross_validate(
        self, folds: Folds, eval_df: DataFrame, configs: Sequence[Config]
    ) -> DataFrame:
        """Fit every configuration on every balanced fold and evaluate on ``eval_df``, some or all of the folds' rows.

        Return the confusion counts per run, fold, side and configuration (``COUNTS_SCHEMA``).
        """
        return self.validate(folds, eval_df, configs, SearchTimer())

    @abstractmethod
    def validate(
        self,
        folds: Folds,
        eval_df: DataFrame,
        configs: Sequence[Config],
        timer: SearchTimer,
    ) -> DataFrame:
        """Implement :meth:`cross_validate`, recording the time of eagerly executed work in ``timer``."""

    @abstractmethod
    def fit(self, folds: Folds, config: Config) -> Classifier:
        """Fit one configuration on the full, class-balanced training set."""

    def explain(
        self, spark: SparkSession, model: Classifier, feature_names: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Return reports on how a fitted model uses the features, keyed by report name. Empty by default."""
        return {}


def count_predictions(
    eval_df: DataFrame, predictions: Column, config_numbers: Sequence[int]
) -> DataFrame:
    """Compute confusion counts from an array column that holds one prediction per configuration."""
    predictions_df = eval_df.select(
        *FIT_KEY,
        "side",
        "label",
        F.posexplode(predictions).alias("position", "prediction")
    )
    config_no = F.get(F.lit(list(config_numbers)), "position").alias("config_no")
    return predictions_df.groupBy(*FIT_KEY, "side", config_no).agg(
        *confusion_counts("label", "prediction")
    )
