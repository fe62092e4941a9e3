"""Expressions over array columns.

These use higher-order array functions instead of one expression per element. This keeps the query plan
small for any array length and keeps the generated code within the JVM's compilation limits.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array of fitted values that the optimiser constant-folds into a single literal."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def _sum_elementwise(
    left: Column | str, right: Column | str, func: Callable[[Column, Column], Column]
) -> Column:
    return F.aggregate(
        F.zip_with(left, right, func), F.lit(0.0), lambda acc, x: acc + x
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vectors."""
    return _sum_elementwise(left, right, lambda x, y: x * y)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance between two vectors."""
    return _sum_elementwise(left, right, lambda x, y: (x - y) * (x - y))
