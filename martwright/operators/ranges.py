"""Range-partitioned tables and reads with partition pruning.

The partitioning scheme is stored in the table metadata, so readers need not know the partition column or its bounds.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.partitions import (
    DEFAULT_PARTITION,
    period_partition,
    period_start,
    range_partition,
)
from martwright.sources.table import Layout, Table

Bound = int | date


@dataclass(frozen=True)
class PeriodPartitioning:
    """One partition per calendar period of a date or timestamp column, named after the period's start date."""

    column: str
    grain: str

    def over(self, layout: Layout) -> Layout:
        """Return a copy of `layout` that derives its partition column from this scheme."""
        description = {"column": self.column, "grain": self.grain}
        return replace(
            layout,
            derive=period_partition(self.column, self.grain),
            description=description,
        )

    def may_hold(self, partition: str, start: date, end: date) -> bool:
        return str(period_start(start, self.grain)) <= partition < str(end)


@dataclass(frozen=True)
class RangePartitioning:
    """One partition per pair of adjacent bounds, named after the lower bound, plus a default for all other values."""

    column: str
    bounds: Sequence[Bound]

    def over(self, layout: Layout) -> Layout:
        """Return a copy of `layout` that derives its partition column from this scheme."""
        bounds = [
            bound if isinstance(bound, int) else str(bound) for bound in self.bounds
        ]
        description = {"column": self.column, "bounds": bounds}
        return replace(
            layout,
            derive=range_partition(self.column, self.bounds),
            description=description,
        )

    def may_hold(self, partition: str, start: Bound, end: Bound) -> bool:
        if partition == DEFAULT_PARTITION:
            return start < self.bounds[0] or end > self.bounds[-1]
        return any(
            partition == str(low) and low < end and start < high
            for low, high in pairwise(self.bounds)
        )


def get_partitioning(table: Table) -> PeriodPartitioning | RangePartitioning:
    description = table.layout.description
    if "grain" in description:
        return PeriodPartitioning(description["column"], description["grain"])
    if "bounds" not in description:
        raise ValueError(f"there is no table with range partitions at {table.path}")
    bounds = [
        bound if isinstance(bound, int) else date.fromisoformat(bound)
        for bound in description["bounds"]
    ]
    return RangePartitioning(description["column"], bounds)


def read_between(table: Table, start: Bound, end: Bound) -> DataFrame:
    """Read the rows whose range column is between `start` (inclusive) and `end` (exclusive)."""
    scheme = get_partitioning(table)
    df = table.read(
        [name for name in set(table.partitions) if scheme.may_hold(name, start, end)]
    )
    low, high = (
        F.lit(str(bound)).cast(table.schema[scheme.column].dataType)
        for bound in (start, end)
    )
    return df.filter((F.col(scheme.column) >= low) & (F.col(scheme.column) < high))


def roll(table: Table, archive: Table, bounds: Sequence[Bound], layout: Layout) -> None:
    """Apply new partition bounds and move rows below the lowest bound to `archive`, one partition per roll.

    Unchanged ranges are not rewritten. The archive is written first, so an interrupted roll is safe to retry.
    """
    current = get_partitioning(table)
    if list(current.bounds) == list(bounds):
        return
    table.layout, roll_no = (
        RangePartitioning(current.column, bounds).over(layout),
        (table.mark or 0) + 1,
    )
    obsolete = [
        str(low)
        for low, _ in set(pairwise(current.bounds)).difference(pairwise(bounds))
    ]
    df = table.read([*obsolete, DEFAULT_PARTITION])
    is_expired = (F.col(current.column) < bounds[0]).eqNullSafe(True)
    archive.replace_partitions(
        [roll_no],
        df.filter(is_expired).withColumn(archive.layout.partition, F.lit(roll_no)),
    )
    table.replace_partitions(
        [*obsolete, DEFAULT_PARTITION], df.filter(~is_expired), roll_no
    )
