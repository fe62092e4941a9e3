"""URL filtering by explicit allow/block rules, falling back to host reputation when no rule matches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.corpus import ascii_lower
from cohortlab.llm.reputation import MULTI_LABEL_SUFFIXES, host_reputation
from cohortlab.operators.skew import join_salted
from cohortlab.runtime import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords for gambling, drug and adult spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "viagra",
    "xxx",
)
MIN_ALPHANUMERIC_SHARE = 0.75

_MARKUP = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)


class Rule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def split_urls(pages: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse ``url`` into ``host``, ``path`` and ``site`` (the host without userinfo or port), retaining ``keep_cols``.

    The host follows the first ``://`` and is ASCII-lowercased. All three are empty if the URL is null or lacks ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    site = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    return pages.select(
        *keep_cols, ascii_lower(host).alias("host"), path.alias("path")
    ).withColumn("site", site)


def label_pages(pages: DataFrame) -> DataFrame:
    """Return ``url`` and a heuristic ``bad`` label derived from ``html``, for crawls without better labels.

    A page is bad if its visible text has a spam keyword or too many symbols. The label is null without visible text.
    A single label is a weak signal, so :func:`filter_urls` only blocks a host based on many pages.
    """
    visible_text = F.regexp_replace("html", _MARKUP, " ")
    texts = pages.select("url", F.explode(F.array(visible_text)).alias("text"))
    n_symbols = F.regexp_count("text", F.lit(r"[^\s\p{L}\p{M}\p{N}]"))
    alphanumeric_share = 1 - F.try_divide(
        n_symbols, F.length(F.regexp_replace("text", r"\s+", ""))
    )
    is_spam = F.col("text").rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")
    return texts.select(
        "url", (is_spam | (alphanumeric_share < MIN_ALPHANUMERIC_SHARE)).alias("bad")
    )


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Allow or block each row of ``pages`` (``page_id``, ``url``), given ``labels`` (``url``, ``bad``).

    The longest matching rule applies; ties prefer the longer host, then ``block``. If no rule matches, a page is
    blocked when its host's bad-page rate exceeds ``max_bad_rate`` with the given ``confidence``. Unlabeled hosts fall
    back to their domain and suffix priors. Null labels are ignored, URLs without a host are blocked, and duplicate
    rows are preserved.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound``.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}.")
    parsed_urls = split_urls(pages, "page_id")
    site_labels = split_urls(labels, "bad").select("site", F.col("bad").cast("boolean"))
    observations = site_labels.unionByName(
        parsed_urls.select("site"), allowMissingColumns=True
    ).filter("site != ''")
    reputation = materialize(host_reputation(observations, confidence, suffixes))

    is_trusted = F.col("bad_rate_bound") <= max_bad_rate
    joined = join_salted(parsed_urls, reputation, ["site"], "left").withColumn(
        "fitting", _longest_matching_rule(rules)
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        F.col("fitting")[0].alias("rule"),
        F.coalesce(
            F.col("fitting")[1], F.when(is_trusted, ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the highest-priority matching rule, or null if none matches."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    dot_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dot_host.endswith(f".{host.lower()}") & F.col("path").startswith(path),
            F.lit([host + path, verdict]),
        )
        for verdict, host, path in sorted_rules
    ]
    return F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
