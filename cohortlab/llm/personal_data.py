"""PII detection by weak supervision, processing text with built-in DataFrame functions only.

Regexes generate candidate spans, and regex, gazetteer and context labelers each vote or abstain on every span. Spark
counts the distinct combinations of votes and features. From this small aggregate, expectation-maximization estimates
labeler accuracies and produces soft labels to train a span classifier, which is applied as one column expression.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.corpus import deduplicate_by_id, select_texts
from cohortlab.llm.personal_data_kinds import NON_PII_CUES, KINDS, PiiKind
from cohortlab.llm.weak_supervision import (
    estimate_reliabilities,
    fit_soft_label_regression,
)
from cohortlab.runtime import materialize

CONTEXT_CHARACTERS = 32
LABELERS = ("regex", "gazetteer", "context")


@dataclass(frozen=True)
class SpanModel:
    """The estimated accuracy of each labeler, and the classifier's weight for each feature."""

    accuracies: dict[str, float]
    weights: dict[str, float]


def find_pii(
    docs: DataFrame, model: SpanModel | None = None, min_probability: float = 0.6
) -> DataFrame:
    """Return ``doc_id``, ``kind``, ``start`` and ``end`` (in code points), ``is_base`` and ``probability`` per span.

    Valid email addresses, IP addresses, card numbers and international phone numbers are base spans and are always
    kept, even where kinds overlap. Other candidates are kept if they score at least ``min_probability`` and overlap
    neither a base span nor an accepted span that starts earlier. If ``model`` is None, one is fitted on ``docs``.
    Null or empty texts produce no rows. Null and duplicate ids follow :func:`deduplicate_by_id`.
    """
    candidates = candidate_spans(docs)
    if model is None:
        candidates = materialize(candidates)
        model = fit_span_model(candidates)
    logit = sum(
        model.weights[name] * feature.cast("double")
        for name, feature in _feature_columns().items()
    )
    scored = candidates.withColumn("probability", 1 / (1 + F.exp(-logit)))
    accepted = scored.filter(
        F.col("is_base") | (F.col("probability") >= min_probability)
    )

    # Both window frames start at unboundedPreceding, which keeps evaluation linear in the number of spans per document.
    doc_window = Window.partitionBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    preceding_window = doc_window.orderBy(
        "start", F.desc("is_base"), F.desc("end"), F.desc("probability"), "kind"
    )
    following_window = doc_window.orderBy(F.desc("start"), F.desc("is_base"))
    overlaps = (F.max("end").over(preceding_window) > F.col("start")) | (
        F.min(F.when(F.col("is_base"), F.col("start"))).over(following_window)
        < F.col("end")
    )
    spans = accepted.withColumn(
        "stays", F.col("is_base") | ~F.coalesce(overlaps, F.lit(False))
    ).filter("stays")
    return spans.select("doc_id", "kind", "start", "end", "is_base", "probability")


def candidate_spans(docs: DataFrame) -> DataFrame:
    """Extract all regex matches for each PII kind, with their offsets, labeler votes and other classifier features.

    Offsets and context are derived from the gaps between matches, obtained by splitting the text on the same pattern.
    """
    trigger_columns = {
        pattern: f"has_{index}"
        for index, pattern in enumerate(dict.fromkeys(k.trigger for k in KINDS))
    }
    texts = select_texts(deduplicate_by_id(docs))
    flagged = texts.withColumns(
        {
            name: F.col("text").rlike(pattern)
            for pattern, name in trigger_columns.items()
        }
    )
    values = F.array(
        *(
            F.when(
                F.col(trigger_columns[k.trigger]),
                F.regexp_extract_all("text", F.lit(k.pattern), 0),
            )
            for k in KINDS
        )
    )
    matches_by_kind = flagged.select(
        "doc_id", "text", F.posexplode(values).alias("kind_no", "values")
    )
    matches = (
        matches_by_kind.filter("size(values) > 0")
        .withColumn("gaps", _by_kind(lambda kind: F.split("text", kind.pattern)))
        .select(
            "doc_id",
            "kind_no",
            "gaps",
            F.posexplode("values").alias("match_no", "value"),
        )
        .select(
            "doc_id",
            "kind_no",
            "match_no",
            "value",
            (F.length(F.expr("gaps[match_no]")) + F.length("value")).alias("advance"),
            F.expr(f"right(gaps[match_no], {CONTEXT_CHARACTERS})").alias("before"),
            F.expr("left(gaps[match_no + 1], 1)").alias("after"),
        )
    )
    running_window = (
        Window.partitionBy("doc_id", "kind_no")
        .orderBy("match_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn("end", F.sum("advance").over(running_window))

    value = F.col("value")
    left_context = F.col("before")
    is_embedded = left_context.rlike(r"[\p{L}\p{N}]\z") | F.col("after").rlike(
        r"[\p{L}\p{N}]"
    )
    return with_offsets.withColumn(
        "is_valid", _by_kind(lambda kind: kind.is_valid(value))
    ).select(
        "doc_id",
        _by_kind(lambda kind: F.lit(kind.name)).alias("kind"),
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        (_by_kind(lambda kind: F.lit(kind.is_base)) & F.col("is_valid")).alias(
            "is_base"
        ),
        _vote(F.col("is_valid"), ~F.col("is_valid")).alias("regex"),
        _by_kind(
            lambda kind: _vote(value.rlike(kind.known), value.rlike(kind.impersonal))
        ).alias("gazetteer"),
        _vote(
            _by_kind(lambda kind: _has_preceding_cue(kind.cues)),
            is_embedded | _has_preceding_cue(NON_PII_CUES),
        ).alias("context"),
        is_embedded.alias("is_embedded"),
        left_context.rlike(r"""[:=]\s*["']?\z""").alias("is_assigned"),
        (F.length(value) < 12).alias("is_short"),
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Estimate the labelers' accuracies from all rows of :func:`candidate_spans`, and train the classifier.

    Only the counts of distinct vote and feature combinations are collected to the driver: at most 216 per kind.
    """
    features = _feature_columns()
    group_key = F.array(
        *LABELERS, *(feature.cast("int") for feature in features.values())
    )
    rows = sorted(
        [*values, count]
        for values, count in candidates.groupBy(group_key).count().collect()
    )
    table = np.array(rows, float).reshape(-1, len(LABELERS) + len(features) + 1)
    votes = table[:, : len(LABELERS)]
    feature_matrix = table[:, len(LABELERS) : -1]
    counts = table[:, -1]
    accuracies, soft_labels = estimate_reliabilities(votes, counts)
    weights = fit_soft_label_regression(feature_matrix, soft_labels, counts)
    return SpanModel(
        *(
            dict(zip(k, v.tolist(), strict=True))
            for k, v in ((LABELERS, accuracies), (features, weights))
        )
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each span replaced by ``[kind]``. Null texts become empty strings."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "kind")
    prev_max_end = F.coalesce(
        F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    outer_spans = spans.withColumn("covered", prev_max_end).filter("end > covered")
    spans_by_doc = outer_spans.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(end, start, covered, kind))) spans")
    )
    segments = F.expr(
        "transform(spans, s -> substr(text, s.covered + 1, s.start - s.covered) || '[' || s.kind || ']')"
    )
    redacted = F.concat(
        F.array_join(segments, ""),
        F.expr("substr(text, element_at(spans, -1).end + 1)"),
    )
    texts = select_texts(deduplicate_by_id(docs)).join(spans_by_doc, "doc_id", "left")
    return texts.select("doc_id", F.coalesce(redacted, "text").alias("text"))


def _feature_columns() -> dict[str, Column]:
    return {
        **{f"kind={kind.name}": F.col("kind") == kind.name for kind in KINDS},
        **{
            f"{labeler}={vote}": F.col(labeler) == vote
            for labeler in LABELERS
            for vote in (1, -1)
        },
        **{name: F.col(name) for name in ("is_embedded", "is_assigned", "is_short")},
    }


def _by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind_no") == index, build_expr(kind))
            for index, kind in enumerate(KINDS)
        )
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _has_preceding_cue(cues: str) -> Column:
    """Check whether any cue word precedes the span in the same sentence."""
    return F.col("before").rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues.split())})(?!\p{{L}})[^!?\n]*+\z"
    )
