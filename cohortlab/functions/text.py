"""Expressions for parsing numbers and labels from raw strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.questionnaire import CSV_LABEL, LABEL

_PADDING = r"[ \t\r\n]*+"
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def column(name: str | Column) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`") if isinstance(name, str) else name


def number(text: str | Column) -> Column:
    """Parse a string as a finite decimal number, returning null if it is invalid.

    A plain cast would also accept ``1f``, ``0x1p3`` and ``NaN``. Most values are exactly 0 or 1, so
    those take a fast path that skips the regex.
    """
    text = column(text)
    value = text.try_cast("double")
    is_number = text.rlike(rf"\A{_PADDING}{_DECIMAL}{_PADDING}\z") & (
        F.abs(value) < math.inf
    )
    # Adding zero turns -0.0 into 0.0.
    return F.when(text == "0", 0.0).when(text == "1", 1.0).when(is_number, value + 0.0)


def parse_binary(text: str | Column) -> Column:
    """Parse a string as 0 or 1, accepting forms such as ``1.0`` or ``+1``. Other values become null."""
    value = number(text)
    return F.when(value == 0, 0).when(value == 1, 1)


def equals_ignore_case(text: str | Column, expected: str) -> Column:
    """Check whether ``text`` equals ``expected``, ignoring surrounding whitespace and ASCII case."""
    return column(text).rlike(rf"(?i)\A{_PADDING}\Q{expected}\E{_PADDING}\z")


def is_header_line(label_col: str | Column = LABEL) -> Column:
    """Detect a header line loaded as data by checking whether the label equals its CSV column name."""
    return equals_ignore_case(label_col, CSV_LABEL)


def label_status(label_col: str | Column = LABEL) -> Column:
    """Classify a label value as ``missing``, ``ok``, ``header`` or ``invalid``."""
    return (
        F.when(column(label_col).isNull(), "missing")
        .when(parse_binary(label_col).isNotNull(), "ok")
        .when(is_header_line(label_col), "header")
        .otherwise("invalid")
    )
