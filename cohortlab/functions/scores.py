"""Expressions over scores and confusion matrix counts. Class 1 is the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Confusion matrix cell -> (true label, predicted label).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def valid_score(score_col: str) -> Column:
    """Return the score if it is in [0, 1], otherwise null. NaN also becomes null."""
    return F.when(F.col(score_col).between(0, 1), F.col(score_col))


def round_score(score: str | Column) -> Column:
    """Round a score to 9 decimals so floating-point summation order does not affect comparisons."""
    return F.round(score, 9)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def confusion_counts(
    label_col: str, prediction_col: str, weight_col: str | None = None
) -> list[Column]:
    """Build the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates, optionally weighting rows by ``weight_col``."""
    counts = []
    for cell, (actual, predicted) in CONFUSION_CELLS.items():
        in_cell = (F.col(label_col) == actual) & (F.col(prediction_col) == predicted)
        count = (
            F.sum(F.when(in_cell, F.col(weight_col)).otherwise(0))
            if weight_col
            else F.count_if(in_cell)
        )
        counts.append(count.alias(cell))
    return counts


def precision(tp: str = "tp", fp: str = "fp") -> Column:
    """Compute precision, ``tp / (tp + fp)``."""
    return safe_divide(F.col(tp), F.col(tp) + F.col(fp))


def recall(tp: str = "tp", fn: str = "fn") -> Column:
    """Compute recall, ``tp / (tp + fn)``."""
    return safe_divide(F.col(tp), F.col(tp) + F.col(fn))


def holdout_metrics() -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from the four confusion matrix columns."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    return {
        "test_accuracy": safe_divide(tp + tn, tn + fp + fn + tp),
        "test_precision": precision(),
        "test_recall": recall(),
        "test_f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
