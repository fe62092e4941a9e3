"""Profile raw columns: value counts, inferred types, modes and means."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.text import column, number
from cohortlab.operators.windows import top_per_group

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``val``, retaining the ``keep`` columns."""
    return df.unpivot(
        list(keep), [column(name) for name in columns], "column_name", "val"
    )


def count_values(long_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``n_rows`` per column and distinct value, including null. Downstream steps operate on these counts."""
    return long_df.groupBy(*group_cols, "column_name", "val").agg(
        F.count("*").alias("n_rows")
    )


def top_values(value_counts: DataFrame, n: int) -> DataFrame:
    """Return each column's ``n`` most frequent values, breaking ties by code point with nulls first."""
    return top_per_group(
        value_counts, ["column_name"], [F.desc("n_rows"), F.asc_nulls_first("val")], n
    )


def top_indicators(value_counts: DataFrame, n: int) -> DataFrame:
    """Return each column's ``n`` most frequent one-hot indicators, with the indicator name as ``val``."""
    most_frequent = top_values(value_counts.filter(F.col("val").isNotNull()), n)
    return most_frequent.withColumn("val", F.concat_ws("_", "column_name", "val"))


def profile_columns(
    value_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_filled``, ``n_numbers``, ``kind``, ``encoded_width`` and ``mode`` for each column.

    A column is numeric only if every non-null value parses as a number. Its mode is the most frequent
    parsed number, with ties going to the smallest, or 0 if there are no numeric values.
    """
    parsed_counts = value_counts.groupBy(
        *group_cols, "column_name", number("val").alias("number")
    ).agg(
        F.sum(F.when(F.col("val").isNotNull(), F.col("n_rows")).otherwise(0)).alias(
            "n_rows"
        ),
        F.count("val").alias("n_texts"),
    )
    is_number = F.col("number").isNotNull()
    mode = F.min(F.when(is_number, F.struct(-F.col("n_rows"), "number")))["number"]
    profiles = parsed_counts.groupBy(*group_cols, "column_name").agg(
        F.sum("n_rows").alias("n_filled"),
        F.sum(F.when(is_number, F.col("n_rows")).otherwise(0)).alias("n_numbers"),
        F.sum("n_texts").alias("n_texts"),
        F.coalesce(mode, F.lit(0.0)).alias("mode"),
    )
    all_numeric = F.col("n_filled") == F.col("n_numbers")
    return profiles.select(
        *group_cols,
        "column_name",
        "n_filled",
        "n_numbers",
        F.when(all_numeric, "numeric").otherwise("categorical").alias("kind"),
        F.when(all_numeric, 1).otherwise(F.col("n_texts")).alias("encoded_width"),
        "mode",
    )


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_filled``, ``n_numbers`` and ``kind`` for each column using only count aggregates."""
    totals = df.agg(
        *(
            F.struct(
                F.count(column(name)).alias("n_filled"),
                F.count(number(name)).alias("n_numbers"),
            ).alias(name)
            for name in columns
        )
    )
    kind = F.when(F.col("n_filled") == F.col("n_numbers"), "numeric").otherwise(
        "categorical"
    )
    return (
        unpivot_columns(totals, columns)
        .select("column_name", "val.*")
        .withColumn("kind", kind)
    )


def is_out_of_domain(col_name: str, allowed_values: Sequence[str]) -> Column:
    """Check whether a value is null or does not exactly match any of the allowed values."""
    return column(col_name).isNull() | ~column(col_name).isin(*allowed_values)


def group_means(
    df: DataFrame, group_cols: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Compute ``n_rows`` and the means of string columns parsed as numbers, per group.

    ``aliases`` maps each source column to its output name. Rows with a null grouping key are dropped.
    """
    mean_aggs = [
        F.avg(number(source_col)).alias(alias) for source_col, alias in aliases.items()
    ]
    return (
        df.dropna(subset=list(group_cols))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_rows"), *mean_aggs)
    )


def pivot_group_means(
    df: DataFrame, pivot_col: Column, pivot_values: Sequence, columns: Sequence[str]
) -> DataFrame:
    """Return one row per column, with ``n_<group>`` and ``mean_<group>`` of its numeric values for each group."""
    numeric_df = df.select(
        pivot_col.alias("group"), *(number(name).alias(name) for name in columns)
    )
    values_by_group = {
        key: F.when(F.col("group") == key, F.col("val")) for key in pivot_values
    }
    # Add a null placeholder per column so that it appears in the result even when the input is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    long_df = unpivot_columns(numeric_df, columns, keep=["group"]).unionByName(
        placeholders, allowMissingColumns=True
    )
    return long_df.groupBy("column_name").agg(
        *(F.count(value).alias(f"n_{key}") for key, value in values_by_group.items()),
        *(F.avg(value).alias(f"mean_{key}") for key, value in values_by_group.items()),
    )


def approximate_cardinalities(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate each column's distinct count, per key and for the whole table (``overall``).

    The overall estimate merges the per-key sketches, so the input is scanned once.
    """
    # Hash the values first, because HLL sketches ignore empty strings.
    hashes = {
        name: F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        for name in columns
    }
    per_key = df.groupBy(key).agg(
        *(
            F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in hashes.items()
        )
    )
    merged = per_key.agg(
        *(F.hll_union_agg(column(name)).alias(name) for name in columns)
    )
    sketches = per_key.withColumn("overall", F.lit(False)).unionByName(
        merged.withColumn("overall", F.lit(True)), allowMissingColumns=True
    )
    return unpivot_columns(sketches, columns, keep=["overall", key]).select(
        "overall", key, "column_name", F.hll_sketch_estimate("val").alias("n_distinct")
    )
