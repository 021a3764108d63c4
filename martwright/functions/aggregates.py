"""Aggregate functions that are not built into Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: str | Column) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def set_union(arrays: str | Column) -> Column:
    """Return the distinct elements across all arrays in a group."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
