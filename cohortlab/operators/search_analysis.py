"""Analyze the cross-validation scores of hyperparameter searches, for any number of runs at once.

``fold_scores`` has one row per ``run_id``, ``config_no`` and ``fold`` with ``train_precision``,
``val_precision`` and ``val_recall``; duplicate rows count once. ``configs`` has one row per run and
configuration with its ``params``. A configuration with a missing validation precision is treated as failed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.naming import param_value, format_params
from cohortlab.functions.scores import round_score, valid_score
from cohortlab.operators.skew import join_lookup
from cohortlab.operators.windows import top_per_group, with_running_sums
from cohortlab.runtime import materialize

FAST_FOLDS, FULL_FOLDS = 3, 5

# Stability band -> exclusive upper bound on the coefficient of variation across folds, in percent.
STABILITY_BANDS = {"excellent": 5, "good": 10, "moderate": 15}
OVERFIT_GAP_THRESHOLD = 0.05

CONFIG_KEY = ["run_id", "config_no"]
_SCORE_COLUMNS = ("train_precision", "val_precision", "val_recall")
_N_SCORE_BUCKETS = 1024


def fold_count(fast_mode: bool) -> int:
    """Return the number of folds for a fast or full search."""
    return FAST_FOLDS if fast_mode else FULL_FOLDS


def aggregate_config_scores(fold_scores: DataFrame) -> DataFrame:
    """Aggregate fold scores into one row per configuration; ``mean_val`` is null for failed configurations.

    Spark prunes any aggregates that the caller does not use.
    """
    fits = fold_scores.select(
        *CONFIG_KEY, "fold", *(valid_score(name).alias(name) for name in _SCORE_COLUMNS)
    )
    fits = fits.groupBy(*CONFIG_KEY, "fold").agg(
        *(F.max(name).alias(name) for name in _SCORE_COLUMNS)
    )
    precision = F.col("val_precision")
    is_complete = F.count(precision) == F.count("*")

    def collect_in_fold_order(name: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("fold", name)))[name]

    return fits.groupBy(*CONFIG_KEY).agg(
        F.when(is_complete, F.avg(precision)).alias("mean_val"),
        F.when(is_complete, F.stddev_pop(precision)).alias("std_val"),
        F.var_pop(precision).alias("variance_val"),
        F.count(precision).cast("int").alias("n_val"),
        F.avg("val_recall").alias("mean_recall"),
        F.stddev_pop("val_recall").alias("std_recall"),
        F.var_pop("val_recall").alias("variance_recall"),
        F.count("val_recall").cast("int").alias("n_recall"),
        F.avg("train_precision").alias("mean_train"),
        F.stddev_pop("train_precision").alias("std_train"),
        collect_in_fold_order("val_precision").alias("val_scores"),
        collect_in_fold_order("train_precision").alias("train_scores"),
        *(
            F.max(F.when(F.col("fold") == fold, F.col(name))).alias(
                f"split{fold}_{subset}_score"
            )
            for subset, name in (
                ("test", "val_precision"),
                ("train", "train_precision"),
            )
            for fold in range(FULL_FOLDS)
        ),
    )


def select_best_configs(scores: DataFrame, n: int = 1) -> DataFrame:
    """Select each run's top ``n`` configurations from :func:`aggregate_config_scores`, ranked by ``place``.

    Ties go to the lowest ``config_no``.
    """
    successful = scores.filter(F.col("mean_val").isNotNull())
    return top_per_group(
        successful, ["run_id"], [round_score("mean_val").desc(), "config_no"], n
    )


def with_params_text(df: DataFrame, configs: DataFrame) -> DataFrame:
    """Add each configuration's ``params`` as a string, or null if they were never logged."""
    return df.join(
        configs.select(*CONFIG_KEY, format_params().alias("params")), CONFIG_KEY, "left"
    )


def _cumulative_score_counts(scores: DataFrame, score_col: Column) -> DataFrame:
    """Count each run's configurations at (``n_configs``) and at or below (``reached``) each score in [0, 1]."""
    score_counts = (
        scores.groupBy("run_id", score_col.alias("level"))
        .agg(F.count("*").alias("n_configs"))
        .dropna()
    )
    bucketed = score_counts.withColumn(
        "bucket", F.floor(F.col("level") * _N_SCORE_BUCKETS)
    )
    return with_running_sums(
        bucketed, ["run_id"], ["level"], {"reached": F.col("n_configs")}
    )


def with_ranks(scores: DataFrame) -> DataFrame:
    """Add ``place`` to :func:`aggregate_config_scores` output: 1 plus the run's number of better configurations."""
    rounded_score = round_score("mean_val")
    rank = (F.col("reached_total") - F.col("reached") + 1).cast("int")
    ranks = _cumulative_score_counts(scores, rounded_score).select(
        "run_id", "level", rank.alias("place")
    )
    return (
        scores.withColumn("level", rounded_score)
        .join(ranks, ["run_id", "level"], "left")
        .drop("level")
    )


def build_search_results(scores: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the :func:`build_config_results` table with each run's ``best_cv_precision``."""
    scores = materialize(scores.drop("val_scores", "train_scores"))
    best_scores = scores.groupBy("run_id").agg(
        F.max("mean_val").alias("best_cv_precision")
    )
    return join_lookup(build_config_results(scores, configs), best_scores, ["run_id"])


def build_config_results(scores: DataFrame, configs: DataFrame) -> DataFrame:
    """Build the results table, with one row per configuration and score columns for each fold.

    Expects the materialized output of :func:`aggregate_config_scores`.
    """
    return with_params_text(with_ranks(scores), configs).select(
        *CONFIG_KEY,
        "params",
        *(f"split{fold}_test_score" for fold in range(FULL_FOLDS)),
        F.col("mean_val").alias("mean_test_score"),
        F.col("std_val").alias("std_test_score"),
        F.col("place").alias("rank_test_score"),
        *(f"split{fold}_train_score" for fold in range(FULL_FOLDS)),
        F.col("mean_train").alias("mean_train_score"),
        F.col("std_train").alias("std_train_score"),
    )


def find_missing_fits(
    runs: DataFrame, configs: DataFrame, fold_scores: DataFrame
) -> DataFrame:
    """Return the fits that still need to run, each with a ``reason`` of ``absent`` or ``failed``."""
    is_valid = valid_score("val_precision").isNotNull()
    statuses = fold_scores.groupBy(*CONFIG_KEY).agg(
        F.array(
            *(
                F.bool_or(F.when(F.col("fold") == fold, is_valid))
                for fold in range(FULL_FOLDS)
            )
        ).alias("done")
    )
    n_folds = F.when(F.col("fast_mode"), FAST_FOLDS).otherwise(FULL_FOLDS)
    planned = join_lookup(
        configs.select(*CONFIG_KEY),
        runs.select("run_id", "model_name", "fast_mode"),
        ["run_id"],
    )
    fits = planned.join(statuses, CONFIG_KEY, "left").withColumn(
        "fold", F.explode(F.sequence(F.lit(0), n_folds - 1))
    )
    succeeded = F.get("done", "fold")
    reason = F.when(succeeded.isNull(), "absent").when(~succeeded, "failed")
    return fits.select(
        *CONFIG_KEY, "fold", "model_name", reason.alias("reason")
    ).dropna(subset="reason")


def _score_summary_aggs() -> dict[str, Column]:
    agg_funcs = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    return {
        name: agg_func("mean_val").alias(f"score_{name}")
        for name, agg_func in agg_funcs.items()
    }


def summarize_grid_scores(scores: DataFrame) -> DataFrame:
    """Summarize the distribution of mean scores within each run, including exact quartiles.

    Expects the materialized output of :func:`aggregate_config_scores`. Quartiles are computed from
    cumulative counts, so a run's scores are never shuffled to a single partition.
    """

    def quantile(probability: float) -> Column:
        position = probability * (F.col("reached_total") - 1)
        lower, upper = (
            F.min(F.when(F.col("reached") > fn(position), F.col("level")))
            for fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position % 1)

    quartiles = (
        _cumulative_score_counts(scores, F.col("mean_val"))
        .groupBy("run_id")
        .agg(
            quantile(0.25).alias("score_q1"),
            quantile(0.5).alias("score_median"),
            quantile(0.75).alias("score_q3"),
        )
    )
    run_stats = scores.groupBy("run_id").agg(
        F.count("*").cast("int").alias("n_configs"),
        F.count_if(F.col("mean_val").isNull()).cast("int").alias("n_failed"),
        *_score_summary_aggs().values(),
    )
    stat_cols = [
        f"score_{name}" for name in ("mean", "std", "min", "q1", "median", "q3", "max")
    ]
    return run_stats.join(quartiles, "run_id", "left").select(
        "run_id", "n_configs", "n_failed", *stat_cols
    )


def summarize_param_effects(scores: DataFrame, configs: DataFrame) -> DataFrame:
    """Summarize the mean scores from :func:`aggregate_config_scores` for each value of each hyperparameter."""
    params = F.filter("params", lambda param: param["param_name"].isNotNull())
    param_pairs = F.transform(
        params,
        lambda param: F.struct(
            param["param_name"].alias("param_name"),
            param_value(param).alias("param_value"),
        ),
    )
    return (
        scores.filter(F.col("mean_val").isNotNull())
        .join(configs, CONFIG_KEY)
        .select("run_id", "mean_val", F.inline(F.array_distinct(param_pairs)))
        .groupBy("run_id", "param_name", "param_value")
        .agg(
            F.count("*").cast("int").alias("n_configs"), *_score_summary_aggs().values()
        )
    )


def summarize_fold_scores(best_configs: DataFrame) -> DataFrame:
    """Summarize precision and recall across folds for :func:`select_best_configs` output, one row per metric."""
    metrics = [
        F.struct(
            F.lit(metric).alias("metric"),
            "config_no",
            F.col(f"n_{suffix}").alias("n_folds"),
            *(
                F.col(f"{name}_{suffix}").alias(f"score_{name}")
                for name in ("mean", "variance", "std")
            ),
        )
        for metric, suffix in (("precision", "val"), ("recall", "recall"))
    ]
    return best_configs.select("run_id", F.inline(F.array(*metrics)))


def assess_fold_stability(best_configs: DataFrame) -> DataFrame:
    """Measure score variation across folds for :func:`select_best_configs` output and assign a stability ``band``."""
    min_score = F.array_min("val_scores")
    max_score = F.array_max("val_scores")
    variation_pct = F.try_divide(100 * F.col("std_val"), F.col("mean_val"))
    bands = [
        F.when(round_score(variation_pct) < threshold, band)
        for band, threshold in STABILITY_BANDS.items()
    ]
    return best_configs.select(
        *CONFIG_KEY,
        "val_scores",
        *(
            F.col(f"{name}_val").alias(f"score_{name}")
            for name in ("mean", "std", "variance")
        ),
        min_score.alias("score_min"),
        max_score.alias("score_max"),
        (max_score - min_score).alias("score_range"),
        variation_pct.alias("variation_pct"),
        F.coalesce(*bands, F.lit("low")).alias("band"),
    )


def assess_overfitting(best_configs: DataFrame) -> DataFrame:
    """Compute the train-minus-validation precision ``gap`` and a ``verdict`` for :func:`select_best_configs` output."""
    gap = F.col("mean_train") - F.col("mean_val")
    rounded = round_score(gap)
    verdict = (
        F.when(rounded > OVERFIT_GAP_THRESHOLD, "overfit")
        .when(rounded < 0, "unusual")
        .when(rounded >= 0, "fine")
    )
    return best_configs.select(
        *CONFIG_KEY,
        "mean_train",
        "mean_val",
        gap.alias("gap"),
        verdict.alias("verdict"),
    )
