"""ROC and precision-recall curves and their areas.

Cases have ``run_id``, ``case_id``, ``true_label`` and ``score``. They are first counted per distinct
score, and the counts are then summed within score buckets, so neither a large run nor heavily tied
scores skew the work onto a single task.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.scores import safe_divide
from cohortlab.operators.skew import join_lookup
from cohortlab.operators.windows import (
    with_lag_and_lead,
    with_quantile_buckets,
    with_running_sums,
)
from cohortlab.runtime import materialize

_BINS_PER_LOGIT = 256
_MAX_LOGIT = 40.0


def is_scored() -> Column:
    """Return whether a case has a binary ``true_label`` and a ``score`` between 0 and 1."""
    return F.col("true_label").isin(0, 1) & F.col("score").between(0, 1)


def _label_counts() -> list[Column]:
    return [
        F.count_if(F.col("true_label") == 1).alias("pos"),
        F.count_if(F.col("true_label") == 0).alias("neg"),
    ]


def _area_aggregates() -> list[Column]:
    """Build the area aggregates from per-score counts (``pos``, ``neg``) and their running sums (``tp``, ``fp``)."""
    pos, neg, tp, fp = (
        F.col(name).cast("double") for name in ("pos", "neg", "tp", "fp")
    )
    return [
        F.sum("pos").alias("n_positive"),
        F.sum("neg").alias("n_negative"),
        F.try_divide(F.sum(neg * (tp - pos / 2)), F.sum(pos) * F.sum(neg)).alias("auc"),
        safe_divide(F.sum(pos * (tp / (tp + fp))), F.sum(pos)).alias("avg_precision"),
    ]


@dataclass(frozen=True)
class ScoreLevels:
    """Positive (``pos``) and negative (``neg``) case counts per group and distinct score."""

    levels: DataFrame
    key: str

    @classmethod
    def of(cls, cases_df: DataFrame) -> Self:
        """Count labels per run and score, deduplicating cases that were logged more than once."""
        scored_df = cases_df.filter(is_scored()).select(
            "run_id", "case_id", "true_label", "score"
        )
        counts_df = (
            scored_df.distinct().groupBy("run_id", "score").agg(*_label_counts())
        )
        return cls.from_counts(materialize(counts_df), "run_id")

    @classmethod
    def from_counts(cls, counts_df: DataFrame, key: str) -> Self:
        """Build from per-score counts, which should be materialized because every curve reads them more than once."""
        return cls(
            with_quantile_buckets(counts_df, "score").withColumn(
                "bucket", -F.col("bucket")
            ),
            key,
        )

    def _from_the_top(self, levels_df: DataFrame, **sum_cols: Column) -> DataFrame:
        sum_cols = {"tp": F.col("pos"), "fp": F.col("neg"), **sum_cols}
        return with_running_sums(levels_df, [self.key], [-F.col("score")], sum_cols)

    def areas(self) -> DataFrame:
        """Compute ``n_positive``, ``n_negative``, exact ``auc`` and uninterpolated ``avg_precision`` per group.

        Tied scores count half towards the AUC, which is null if a class is absent.
        """
        return (
            self._from_the_top(self.levels).groupBy(self.key).agg(*_area_aggregates())
        )

    def roc_curve(self) -> DataFrame:
        """Return the ROC points, starting at the origin, for groups that contain both classes.

        An intermediate point is dropped if the steps before and after it are identical.
        """
        step = F.struct("pos", "neg")
        steps_df = with_lag_and_lead(self.levels, [self.key], -F.col("score"), step)
        steps_df = steps_df.withColumn(
            "kept", F.col("previous").isNull() | ~step.eqNullSafe(F.col("next"))
        )
        points_df = self._from_the_top(
            steps_df.drop("previous", "next"), point_no=F.col("kept").cast("int")
        )
        points_df = points_df.filter(
            F.col("kept") & (F.col("tp_total") > 0) & (F.col("fp_total") > 0)
        )
        point_cols = {
            "point_no": F.col("point_no"),
            "threshold": F.col("score"),
            "tp": F.col("tp"),
            "fp": F.col("fp"),
            "fpr": F.col("fp") / F.col("fp_total"),
            "tpr": F.col("tp") / F.col("tp_total"),
        }
        origin = {**dict.fromkeys(point_cols, 0), "threshold": None}
        return self._with_end_point(
            points_df, point_cols, origin, F.col("point_no") == 1
        )

    def pr_curve(self) -> DataFrame:
        """Return precision and recall at every score, ending at recall 0, for groups with a positive case."""
        points_df = self._from_the_top(self.levels, level=F.lit(1)).filter(
            F.col("tp_total") > 0
        )
        point_cols = {
            "point_no": F.col("level_total") - F.col("level"),
            "threshold": F.col("score"),
            "precision_at": F.col("tp") / (F.col("tp") + F.col("fp")),
            "recall_at": F.col("tp") / F.col("tp_total"),
        }
        end_point = {
            "point_no": F.col("level_total"),
            "threshold": None,
            "precision_at": 1,
            "recall_at": 0,
        }
        return self._with_end_point(
            points_df, point_cols, end_point, F.col("level") == 1
        )

    def best_thresholds(self, required_recall: float) -> DataFrame:
        """Return the highest-precision ``threshold`` that meets ``required_recall``, per group with a positive case.

        Cases scoring at or above the threshold are predicted positive. Precision ties go to the lowest threshold.
        """
        if not 0 <= required_recall <= 1:
            raise ValueError("The required recall must lie from 0 to 1.")
        numerator, denominator = (
            Fraction(required_recall).limit_denominator(10**6).as_integer_ratio()
        )
        tp = F.col("tp")
        fp = F.col("fp")
        positives = F.col("tp_total")
        candidates_df = self._from_the_top(self.levels).filter(
            (positives > 0) & (tp * denominator >= positives * numerator)
        )
        threshold_metrics = F.struct(
            F.col("score").alias("threshold"),
            (F.col("fp_total") - fp).alias("tn"),
            fp,
            (positives - tp).alias("fn"),
            tp,
            (tp / (tp + fp)).alias("precision_at"),
            (tp / positives).alias("recall_at"),
        )
        best = F.max_by(threshold_metrics, F.struct(tp / (tp + fp), -F.col("score")))
        return (
            candidates_df.groupBy(self.key)
            .agg(best.alias("best"))
            .select(self.key, "best.*")
        )

    def _with_end_point(
        self,
        points_df: DataFrame,
        point_cols: dict,
        end_point: dict,
        is_highest: Column,
    ) -> DataFrame:
        """Emit the end point from each group's highest-score row to avoid a second pass."""
        point_struct, end_struct = (
            F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
            for fields in (point_cols, end_point)
        )
        return points_df.select(
            self.key,
            F.inline(
                F.when(is_highest, F.array(point_struct, end_struct)).otherwise(
                    F.array(point_struct)
                )
            ),
        )


def approximate_areas(
    cases_df: DataFrame, pools_df: DataFrame, key: str, tolerance: float = 0.01
) -> DataFrame:
    """Approximate :meth:`ScoreLevels.areas` for pooled runs from a score histogram, within a relative tolerance.

    ``pools_df`` maps each ``run_id`` to its pool's ``key``; pools with only one class are excluded. The histogram
    also gives the worst-case error caused by the unknown order within its bins. Pools whose error bound
    exceeds the tolerance fall back to the exact computation.
    """
    scored_df = (
        cases_df.filter(is_scored())
        .select("run_id", "case_id", "true_label", "score")
        .distinct()
    )
    pooled_df = join_lookup(scored_df, pools_df.select("run_id", key), ["run_id"])
    score = F.col("score")
    # Bin by log-odds to keep a fine resolution near 0 and 1, where confident models concentrate their scores.
    log_odds = F.greatest(F.log(score), F.lit(-_MAX_LOGIT)) - F.greatest(
        F.log(1 - score), F.lit(-_MAX_LOGIT)
    )
    bins_df = pooled_df.groupBy(
        key, F.floor(log_odds * _BINS_PER_LOGIT).alias("bin")
    ).agg(
        *_label_counts(), (F.min(score) < F.max(score)).cast("double").alias("untied")
    )
    descending_window = Window.partitionBy(key).orderBy(F.desc("bin"))
    bins_df = bins_df.withColumns(
        {
            "tp": F.sum("pos").over(descending_window),
            "fp": F.sum("neg").over(descending_window),
        }
    )

    pos, neg, tp, fp = (
        F.col(name).cast("double") for name in ("pos", "neg", "tp", "fp")
    )
    unordered_pos = F.col("untied") * pos
    precision_span = safe_divide(tp, tp + fp - neg) - safe_divide(
        tp - pos + 1, tp - pos + 1 + fp
    )
    estimates_df = bins_df.groupBy(key).agg(
        *_area_aggregates(),
        safe_divide(F.sum(unordered_pos * neg) / 2, F.sum(pos) * F.sum(neg)).alias(
            "auc_error"
        ),
        safe_divide(F.sum(unordered_pos * precision_span), F.sum(pos)).alias(
            "avg_precision_error"
        ),
    )
    estimates_df = materialize(estimates_df.filter(F.col("auc").isNotNull()))

    def is_within_tolerance(metric: str) -> Column:
        return F.col(f"{metric}_error") * (1 + tolerance) <= tolerance * F.col(metric)

    is_accurate = is_within_tolerance("auc") & is_within_tolerance("avg_precision")
    areas_df = estimates_df.filter(is_accurate).drop("auc_error", "avg_precision_error")
    fallback_pools_df = estimates_df.filter(~is_accurate)
    if fallback_pools_df.isEmpty():
        return areas_df
    fallback_cases_df = join_lookup(
        pooled_df, fallback_pools_df.select(key), [key], "left_semi"
    )
    counts_df = materialize(
        fallback_cases_df.groupBy(key, "score").agg(*_label_counts())
    )
    return areas_df.unionByName(ScoreLevels.from_counts(counts_df, key).areas())
