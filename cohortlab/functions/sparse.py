"""Sparse vectors as plain structs of ``size``, ``slots`` (ascending indices) and non-zero ``values``.

Row size depends on the number of non-zero entries rather than on column cardinality, and equal vectors are equal
structs. Operators accept ``features`` as a sparse struct or a dense array and preserve that representation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def entry(slot: Column, value: Column) -> Column:
    """Build a (``slot``, ``value``) struct for one vector entry."""
    return F.struct(slot.cast("int").alias("slot"), value.alias("value"))


def sparse(size: Column, entries: Column) -> Column:
    """Build a sparse vector from an array of entries sorted by slot, dropping zero and null values."""

    def to_vector(nonzero: Column) -> Column:
        return F.struct(
            size.cast("int").alias("size"),
            nonzero["slot"].alias("slots"),
            nonzero["value"].alias("values"),
        )

    # Bind the entries to a lambda variable so they are evaluated once rather than once per field.
    return F.transform(
        F.array(F.filter(entries, lambda x: x["value"] != 0)), to_vector
    )[0]


def is_sparse(df: DataFrame) -> bool:
    """Return whether ``features`` is sparse."""
    return isinstance(df.schema["features"].dataType, StructType)


def width(df: DataFrame) -> Column:
    """Return the dimension of the ``features`` vector."""
    return F.col("features.size") if is_sparse(df) else F.size("features")


def feature_at(df: DataFrame, slot: int) -> Column:
    """Return the value of ``features`` at index ``slot``."""
    return (
        _value_at(F.col("features"), F.lit(slot))
        if is_sparse(df)
        else F.col("features")[slot]
    )


def as_dense(df: DataFrame) -> DataFrame:
    """Convert ``features`` to a dense array."""
    if not is_sparse(df):
        return df
    dense = F.transform(
        F.array_repeat(F.lit(0), width(df)),
        lambda _, slot: _value_at(F.col("features"), slot),
    )
    return df.withColumn("features", dense)


def explode_features(df: DataFrame) -> DataFrame:
    """Explode ``features`` into one (``slot``, ``value``) row per stored entry. Sparse vectors omit zeros."""
    if is_sparse(df):
        return df.select(
            F.inline(F.arrays_zip("features.slots", "features.values"))
        ).toDF("slot", "value")
    return df.select(F.posexplode("features").alias("slot", "value"))


def between(df: DataFrame, start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate between two vectors that use the same representation as ``features`` in ``df``."""

    def interpolate(x: Column, y: Column) -> Column:
        return x + fraction * (y - x)

    if not is_sparse(df):
        return F.zip_with(start, end, interpolate)
    slots = F.sort_array(F.array_union(start["slots"], end["slots"]))
    entries = F.transform(
        slots,
        lambda slot: entry(
            slot, interpolate(_value_at(start, slot), _value_at(end, slot))
        ),
    )
    return sparse(start["size"], entries)


def _value_at(vector: Column, slot: Column) -> Column:
    return F.coalesce(
        F.get(
            vector["values"], (F.array_position(vector["slots"], slot) - 1).cast("int")
        ),
        F.lit(0.0),
    )
