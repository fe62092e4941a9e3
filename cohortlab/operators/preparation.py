"""Encode string columns as unscaled feature vectors: mode-imputed numeric values, then one-hot indicators."""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.errors import DataError
from cohortlab.functions.arrays import array_literal
from cohortlab.functions.sparse import entry, sparse
from cohortlab.functions.text import column, number, parse_binary
from cohortlab.operators.cleaning import (
    LabelCounts,
    count_labels,
    count_true,
    filter_data_rows,
)
from cohortlab.operators.profiling import unpivot_columns, profile_columns, count_values
from cohortlab.operators.skew import join_salted
from cohortlab.operators.windows import with_running_sums
from cohortlab.questionnaire import LABEL
from cohortlab.runtime import background, create_local_df, materialize

_CATEGORIES_PER_BUCKET = 8
_DICTIONARY_SCHEMA = "slot int, encoded_name string, source_column string, category string, fill_value double"


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted feature encoder, applied as a single projection on a batch or streaming DataFrame."""

    fill_values: Mapping[str, float]
    categories: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_indicators: int | None = None
    ) -> Self:
        """Infer each column's type and learn its mode or categories in a single scan.

        Raises ``DataError`` if the total number of categories exceeds ``max_indicators``, since that suggests
        an identifier or free-text column.
        """
        if not columns:
            raise DataError("The data set has no feature column.")
        value_counts = materialize(count_values(unpivot_columns(df, columns)))
        fill_values = _fit_fill_values(value_counts, columns, numeric_only=True)
        categorical_cols = [name for name in columns if name not in fill_values]
        return cls(
            fill_values, _fit_categories(value_counts, categorical_cols, max_indicators)
        )

    @classmethod
    def fit_numbers(
        cls, df: DataFrame, columns: Sequence[str], numeric_only: bool = False
    ) -> Self:
        """Fit all columns as numeric. With ``numeric_only``, skip columns that contain non-numeric values."""
        return cls(
            _fit_fill_values(
                count_values(unpivot_columns(df, columns)), columns, numeric_only
            ),
            {},
        )

    @classmethod
    def fit_indicators(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit all columns as categorical."""
        return cls(
            {}, _fit_categories(count_values(unpivot_columns(df, columns)), columns)
        )

    @classmethod
    def from_dictionary(cls, dictionary: DataFrame) -> Self:
        """Restore an encoder from its saved :meth:`dictionary`."""
        fill_values, categories = {}, {}
        for row in dictionary.orderBy("slot").collect():
            if row.category is None:
                fill_values[row.source_column] = row.fill_value
            else:
                categories.setdefault(row.source_column, []).append(row.category)
        return cls(fill_values, categories)

    def _entries(self) -> list[tuple]:
        numeric_entries = [
            (name, name, None, fill_value)
            for name, fill_value in self.fill_values.items()
        ]
        indicator_entries = [
            (f"{name}_{value}", name, value, None)
            for name, values in self.categories.items()
            for value in values
        ]
        return numeric_entries + indicator_entries

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [name for name, *_ in self._entries()]

    def dictionary(self, spark: SparkSession) -> DataFrame:
        """Return one row per vector slot, with its source column and its category or fill value."""
        rows = [(slot, *fields) for slot, fields in enumerate(self._entries())]
        return create_local_df(spark, rows, _DICTIONARY_SCHEMA)

    def vector(self) -> Column:
        """Build the ``features`` column as a dense array, with the feature names in its ``names`` metadata."""
        one_hot_arrays = [self._indicators(name) for name in self.categories]
        return F.concat(self._numbers(), *one_hot_arrays).alias(
            "features", metadata={"names": self.names}
        )

    def sparse_vector(self) -> Column:
        """Build the ``features`` column as a sparse vector, with at most one entry per source column."""
        numeric_entries = F.transform(
            self._numbers(), lambda value, slot: entry(slot, value)
        )
        indicator_entries = []
        size = len(self.fill_values)
        for name, values in self.categories.items():
            position = self._position(name)
            indicator_entries.append(
                F.array(entry(size + position - 1, F.signum(position)))
            )
            size += len(values)
        return sparse(F.lit(size), F.concat(numeric_entries, *indicator_entries)).alias(
            "features"
        )

    def n_imputed(self) -> Column:
        """Count the numeric values in a row that are imputed with the mode."""
        return F.size(
            F.filter(self._numeric_cells(), lambda value: number(value).isNull())
        )

    def n_unseen(self) -> Column:
        """Count the categorical values in a row that were not seen during fitting."""
        return count_true(
            column(name).isNotNull() & (self._position(name) == 0)
            for name in self.categories
        )

    def _numeric_cells(self) -> Column:
        return F.array(*map(column, self.fill_values)).cast("array<string>")

    def _numbers(self) -> Column:
        modes = array_literal(self.fill_values.values(), "double")
        return F.zip_with(
            self._numeric_cells(),
            modes,
            lambda value, mode: F.coalesce(number(value), mode),
        )

    def _position(self, name: str) -> Column:
        """Look up the 1-based category index in a hash table, returning 0 for null and unseen values."""
        buckets = [
            {} for _ in range(1 + len(self.categories[name]) // _CATEGORIES_PER_BUCKET)
        ]
        for position, category in enumerate(self.categories[name], start=1):
            buckets[zlib.crc32(category.encode()) % len(buckets)][category] = position
        bucket = F.get(
            array_literal(buckets, "map<string, int>"),
            (F.crc32(column(name)) % len(buckets)).cast("int"),
        )
        return F.coalesce(F.try_element_at(bucket, column(name)), F.lit(0))

    def _indicators(self, name: str) -> Column:
        """One-hot encode a column by slicing a zero-padded array with a single 1, offset by the category index."""
        width = len(self.categories[name])
        zeros = F.array_repeat(F.lit(0.0), width)
        return F.slice(
            F.concat(zeros, F.array(F.lit(1.0)), zeros),
            width + 2 - self._position(name),
            width,
        )


def _fit_fill_values(
    value_counts: DataFrame, columns: Sequence[str], numeric_only: bool
) -> dict[str, float]:
    """Return each column's mode, collecting one row per column to the driver."""
    profiles = dict.fromkeys(columns, Row(kind="numeric", mode=0.0))
    profiles.update(
        (profile.column_name, profile)
        for profile in profile_columns(value_counts).collect()
    )
    return {
        name: profile.mode
        for name, profile in profiles.items()
        if profile.kind == "numeric" or not numeric_only
    }


def _fit_categories(
    value_counts: DataFrame, columns: Sequence[str], limit: int | None = None
) -> dict[str, list[str]]:
    """Return each column's sorted categories. Raise rather than truncate if the total exceeds ``limit``."""
    category_counts = value_counts.filter(
        F.col("column_name").isin(list(columns)) & F.col("val").isNotNull()
    )
    if limit is not None:
        cardinalities = dict(category_counts.groupBy("column_name").count().collect())
        if sum(cardinalities.values()) > limit:
            widest_col = max(cardinalities, key=cardinalities.get)
            raise DataError(
                f"One-hot encoding needs over {limit} indicators; clean or exclude {widest_col}."
            )
    categories = {name: [] for name in columns}
    for name, category in sorted(
        category_counts.select("column_name", "val").collect()
    ):
        categories[name].append(category)
    return categories


@dataclass(frozen=True)
class EncodedTable:
    """A table's data rows encoded as ``id``, sparse ``features`` and ``label``. Invalid labels are null."""

    rows: DataFrame
    preparation: FeatureEncoder
    label_counts: LabelCounts

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        max_indicators: int | None = None,
    ) -> Self:
        """Fit an encoder on all data rows, including those with an invalid label, and apply it."""
        with background(df.sparkSession) as submit:
            label_counts_future = submit(count_labels, df)
            encoder = FeatureEncoder.fit(
                filter_data_rows(df), feature_cols, max_indicators
            )
        return cls.of(df, encoder, label_counts_future.result())

    @classmethod
    def of(
        cls, df: DataFrame, encoder: FeatureEncoder, label_counts: LabelCounts
    ) -> Self:
        """Apply an encoder that may have been fitted on other data."""
        encoded = filter_data_rows(df).select(
            "id", encoder.sparse_vector(), parse_binary(LABEL).alias("label")
        )
        return cls(encoded, encoder, label_counts)

    def stored(self) -> Self:
        """Return a materialized copy, so jobs that read the table repeatedly encode it only once."""
        return replace(self, rows=materialize(self.rows))

    @property
    def labelled(self) -> DataFrame:
        """The rows with a valid label, usable for training."""
        return self.rows.filter(F.col("label").isNotNull())

    @property
    def unlabelled(self) -> DataFrame:
        """The rows without a valid label."""
        return self.rows.filter(F.col("label").isNull()).drop("label")


def encode_per_key(df: DataFrame, key: str) -> DataFrame:
    """Replace the ``texts`` array of raw values with sparse ``features``, fitting a separate encoding per key.

    The other columns must uniquely identify each row. The encodings stay in a DataFrame with one row per key,
    column and value, so there is no limit on the number of keys or categories.
    """
    id_cols = [name for name in df.columns if name != "texts"]
    long_df = df.select(*id_cols, F.posexplode("texts").alias("column_name", "val"))
    value_counts = materialize(count_values(long_df, [key]))
    profiles = profile_columns(value_counts, [key]).select(
        key, "column_name", "kind", "mode"
    )

    is_numeric = F.col("kind") == "numeric"
    is_not_null = F.col("val").isNotNull()
    is_first = (
        F.row_number().over(Window.partitionBy(key, "column_name").orderBy("val")) == 1
    )
    distinct_values = value_counts.join(profiles, [key, "column_name"]).withColumns(
        {
            "opens_slot": F.when(is_numeric, is_first)
            .otherwise(is_not_null)
            .cast("int"),
            "bucket": F.col("column_name"),
        }
    )
    encoded_value = F.when(is_numeric, F.coalesce(number("val"), "mode")).when(
        is_not_null, 1.0
    )
    # Null values also have entries, so they need a null-safe join key.
    join_key = F.coalesce(F.concat(F.lit("="), "val"), F.lit("")).alias("spelling")
    lookup = with_running_sums(
        distinct_values, [key], ["column_name", "val"], {"n_slots": F.col("opens_slot")}
    ).select(
        key,
        "column_name",
        join_key,
        entry(F.col("n_slots") - 1, encoded_value).alias("entry"),
        "n_slots_total",
    )
    entries = join_salted(
        long_df.select(*id_cols, "column_name", join_key),
        lookup,
        [key, "column_name", "spelling"],
    )
    vectors = entries.groupBy(*id_cols, "n_slots_total").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    return vectors.select(
        *id_cols, sparse(F.col("n_slots_total"), F.col("entries")).alias("features")
    )
