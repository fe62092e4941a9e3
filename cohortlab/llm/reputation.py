"""Empirical-Bayes reputation of web hosts: beta-binomial shrinkage from host to registered domain to suffix.

A node's bad-page rate is drawn from a beta distribution centered on its parent's rate. Each level's concentration, or
*strength*, is estimated from the overdispersion among siblings. Counts are aggregated bottom-up, with each child's
effective sample size bounded by that concentration. Priors are propagated top-down and exclude each node's own
observations to avoid double counting.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.skew import join_salted
from cohortlab.runtime import materialize

# Common multi-label public suffixes. Pass the Public Suffix List for full coverage.
MULTI_LABEL_SUFFIXES = tuple(
    """ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr
    edu.au github.io gov.au gov.uk net.au org.au org.uk""".split()
)

MIN_STRENGTH = 1.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1000.0
_LEVELS = ("site", "domain", "suffix", "world")


def host_reputation(
    observations: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Estimate the posterior ``bad_rate`` and its lower bound per ``site``. The ``bad`` label may be null.

    Also returns ``domain``, ``suffix``, and labeled page counts ``n`` and ``n_bad``. An IP address is its own domain.
    """
    hosts = observations.groupBy("site").agg(
        F.count("bad").alias("n"), F.count_if("bad").alias("n_bad")
    )
    hosts_with_priors = _with_priors(
        materialize(_with_ancestors(hosts, suffixes)), _LEVELS
    )
    alpha = F.col("prior_bad") + F.col("n_bad")
    beta = F.col("prior_n") + F.col("n") - alpha
    return hosts_with_priors.select(
        *_LEVELS[:3],
        "n",
        "n_bad",
        (alpha / (alpha + beta)).alias("bad_rate"),
        beta_lower_bound(alpha, beta, confidence).alias("bad_rate_bound"),
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Compute the ``1 - confidence`` quantile of a beta distribution using Paulson's cube-root approximation.

    The approximation breaks down for ``beta`` below 1, so it is clamped to 1, which underestimates the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(1.0))
    u, v = 1 / (9 * alpha), 1 / (9 * beta)
    scale = F.sqrt(
        F.greatest((1 - v) ** 2 * u + (1 - u) ** 2 * v - z * z * u * v, F.lit(0.0))
    )
    cube_root = ((1 - u) * (1 - v) - z * scale) / ((1 - v) ** 2 - z * z * v)
    return 1 - beta / (beta + alpha * F.greatest(cube_root, F.lit(0.0)) ** 3)


def _with_ancestors(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    lengths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    n_labels = F.coalesce(
        *(
            F.when(F.substring_index("site", ".", -n).isin(*suffixes), n)
            for n in lengths
        ),
        F.lit(1),
    )
    is_ip = F.col("site").rlike(r"\A([0-9.]+|\[.*\])\z")
    return hosts.withColumn("n_labels", n_labels).withColumns(
        {
            "domain": F.when(is_ip, F.col("site")).otherwise(
                F.expr("substring_index(site, '.', -n_labels - 1)")
            ),
            "suffix": F.when(is_ip, "").otherwise(
                F.expr("substring_index(site, '.', -n_labels)")
            ),
            "world": F.lit(0),
        }
    )


def _with_priors(nodes: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add prior pseudo-counts ``prior_bad`` and ``prior_n`` to materialized nodes. The root's prior is uniform."""
    if len(levels) == 1:
        return nodes.withColumns({"prior_bad": F.lit(1.0), "prior_n": F.lit(2.0)})
    ancestors = levels[1:]
    concentration = _estimate_concentration(nodes, ancestors)
    discount = concentration / (concentration + F.col("n"))
    n_eff = discount * F.col("n")
    n_bad_eff = discount * F.col("n_bad")
    parents = materialize(
        nodes.groupBy(*ancestors).agg(
            F.sum(n_eff).alias("n"), F.sum(n_bad_eff).alias("n_bad")
        )
    )
    posteriors = _with_priors(parents, ancestors).selectExpr(
        *ancestors, "prior_bad + n_bad parent_bad", "prior_n + n parent_n"
    )
    leave_one_out_n = F.col("parent_n") - n_eff
    leave_one_out_rate = F.greatest(
        (F.col("parent_bad") - n_bad_eff) / leave_one_out_n, F.lit(1e-12)
    )
    # Match the beta prior's variance to the between-sibling variance plus the uncertainty in the parent's rate.
    prior_n = concentration * leave_one_out_n / (concentration + leave_one_out_n + 1)
    joined = join_salted(nodes, posteriors, ancestors)
    return joined.withColumns(
        {"prior_bad": prior_n * leave_one_out_rate, "prior_n": prior_n}
    )


def _estimate_concentration(nodes: DataFrame, ancestors: Sequence[str]) -> float:
    """Estimate the beta distribution's concentration from the ANOVA estimate of intraclass correlation."""
    n = F.col("n").cast("double")
    n_bad = F.col("n_bad").cast("double")
    group_stats = (
        nodes.filter("n >= 1")
        .groupBy(*ancestors)
        .agg(
            (F.sum(n_bad**2 / n) - F.sum(n_bad) ** 2 / F.sum(n)).alias("between"),
            (F.count("*") - 1).alias("free_between"),
            F.sum(n_bad - n_bad**2 / n).alias("within"),
            F.sum(n - 1).alias("free_within"),
            (F.sum(n) - F.sum(n**2) / F.sum(n)).alias("weight"),
        )
        .filter("free_between > 0")
    )
    ss_between, dof_between, ss_within, dof_within, weight = group_stats.select(
        *map(F.sum, group_stats.columns[-5:])
    ).first()
    if not dof_within or not ss_between + ss_within:
        return DEFAULT_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / weight
    return (
        min(max(var_within / var_between, MIN_STRENGTH), MAX_STRENGTH)
        if var_between > 0
        else MAX_STRENGTH
    )
