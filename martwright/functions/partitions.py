"""Partition key expressions for calendar period, range, list and hash partitioning."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.labels import first_matching_label

DEFAULT_PARTITION = "default"
GRAINS = ("day", "week", "month", "year")


def period_partition(column: str | Column, grain: str) -> Column:
    """Truncate a date or timestamp to the first day of its calendar period."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    day = F.to_date(column)
    return day if grain == "day" else F.trunc(day, grain)


def period_start(day: date, grain: str) -> date:
    """Return the first day of the period containing `day`, matching `period_partition`."""
    starts = (
        day,
        day - timedelta(day.weekday()),
        day.replace(day=1),
        day.replace(month=1, day=1),
    )
    return starts[GRAINS.index(grain)]


def range_partition(column: str, bounds: Sequence[int] | Sequence[date]) -> Column:
    """Return the lower bound of the value's half-open range as a string, or the default partition if out of range."""
    ranges = list(pairwise(bounds))
    if not ranges or any(start >= end for start, end in ranges):
        raise ValueError("range partitions need two or more rising bounds")
    value = F.col(column)
    return first_matching_label(
        ((str(start), (value >= start) & (value < end)) for start, end in ranges),
        DEFAULT_PARTITION,
    )


def list_partition(column: str, lists: Mapping[str, Collection]) -> Column:
    """Return the name of the list containing the value, or the default partition if there is none."""
    value_counts = Counter(value for values in lists.values() for value in set(values))
    if duplicates := [value for value, count in value_counts.items() if count > 1]:
        raise ValueError(f"values in more than one list: {duplicates}")
    if lists.keys() & {DEFAULT_PARTITION, ""}:
        raise ValueError(f"a list needs a name other than {DEFAULT_PARTITION!r}")
    return first_matching_label(
        ((name, F.col(column).isin(*values)) for name, values in lists.items()),
        DEFAULT_PARTITION,
    )


def hash_partition(column: str, num_partitions: int) -> Column:
    """Return a deterministic, zero-based partition ID for the value, matching Spark's bucket assignment."""
    return F.pmod(F.hash(column), F.lit(num_partitions))
