"""Filtering of invalid rows and parsing of column values."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.text import (
    column,
    is_header_line,
    label_status,
    number,
    parse_binary,
)
from cohortlab.questionnaire import LABEL

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabelCounts:
    """Row counts by label status."""

    ok: int = 0
    missing: int = 0
    header: int = 0
    invalid: int = 0

    @property
    def dropped(self) -> int:
        """The number of rows without a valid label, which cannot be used for training."""
        return self.missing + self.header + self.invalid


def filter_data_rows(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Drop rows with a null label and header lines that were loaded as data."""
    return rows.filter(column(label).isNotNull() & ~is_header_line(label))


def with_label(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Add a ``label`` column parsed as 0 or 1, or null if the value is neither."""
    return rows.withColumn("label", parse_binary(label))


def filter_labelled_rows(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Add the parsed ``label`` column and keep the rows where it is 0 or 1."""
    return with_label(rows, label).filter(F.col("label").isNotNull())


def count_labels(rows: DataFrame, label: str = LABEL) -> LabelCounts:
    """Count rows by label status and log a warning if any will be dropped."""
    counts = LabelCounts(**dict(rows.groupBy(label_status(label)).count().collect()))
    if counts.dropped:
        logger.warning(
            "Dropping %d rows without a valid label: %s", counts.dropped, counts
        )
    return counts


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row. The conditions must not be null."""
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def coerce_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as numbers and add ``n_failed``, the number of parse failures in each row."""
    n_non_null = count_true(column(name).isNotNull() for name in columns)
    parsed_df = rows.withColumn("n_texts", n_non_null).withColumns(
        {name: number(name) for name in columns}
    )
    return parsed_df.withColumn("n_failed", F.col("n_texts") - n_non_null).drop(
        "n_texts"
    )
