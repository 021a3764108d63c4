"""Partition rollover for an orders table that retains a sliding window of monthly ranges."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.partitions import DEFAULT_PARTITION
from martwright.jobs import job
from martwright.operators.layouts import partitioned
from martwright.operators.ranges import RangePartitioning, get_partitioning, roll
from martwright.operators.reshape import report
from martwright.plans.storage.maintenance import read_period
from martwright.sources.inputs import read_input
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.table import Table

RANGE_LAYOUT = partitioned("range_start", few_values=True)
READ_PERIODS = (
    (date(2023, 5, 15), date(2023, 7, 15)),
    (date(2024, 1, 10), date(2024, 1, 20)),
    (date(2024, 4, 15), date(2032, 1, 1)),
)


def build_monthly_bounds(start: date, months: int) -> list[date]:
    """Return the start dates of `months` consecutive months, plus the next month's as the exclusive upper bound."""
    month_indexes = range(
        start.year * 12 + start.month - 1, start.year * 12 + start.month + months
    )
    return [date(index // 12, index % 12 + 1, 1) for index in month_indexes]


@job
def roll_partitions(
    spark: SparkSession, path: str, archive: str, bounds: Sequence[date]
) -> DataFrame:
    """Apply new date bounds to a table and return totals for each range, the default partition and the archive.

    Rows before the first bound are archived, and new ranges are populated from the default partition.
    """
    table = Table(spark, path)
    archive_table = Table(
        spark, archive, table.schema, partitioned("roll_no", few_values=True)
    )
    roll(table, archive_table, bounds, RANGE_LAYOUT)
    partition = F.col(RANGE_LAYOUT.partition)
    range_specs = [
        _build_report_columns("range", period, partition == str(period[0]))
        for period in pairwise(get_partitioning(table).bounds)
    ]
    summary_df = report(
        table.scan(),
        [
            *range_specs,
            _build_report_columns("default", counts=partition == DEFAULT_PARTITION),
        ],
    )
    return summary_df.unionByName(
        report(archive_table.read(), [_build_report_columns("archive")])
    )


@job
def orders_partition_rollover(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2023, 4, 1),
    new_first_month: date = date(2023, 6, 1),
    months: int = 12,
    target: str | None = None,
) -> DataFrame:
    """Write orders to monthly range partitions, roll the window forward, and query `READ_PERIODS` by date alone.

    The initial load is skipped if the table already exists in `target`.
    """
    target = target or create_scratch_folder(spark)
    layout = RangePartitioning(
        "order_date", build_monthly_bounds(first_month, months)
    ).over(RANGE_LAYOUT)
    table = Table(spark, f"{target}/orders", layout=layout)
    if table.schema is None:
        table.replace(read_input(spark, data_dir, "raw_orders"))
    summary_df = roll_partitions(
        spark,
        table.path,
        f"{target}/archive",
        build_monthly_bounds(new_first_month, months),
    )
    period_summaries = (
        report(
            read_period(spark, table.path, *period),
            [_build_report_columns("read", period)],
        )
        for period in READ_PERIODS
    )
    return reduce(DataFrame.unionByName, period_summaries, summary_df)


def _build_report_columns(
    row_kind: str,
    period: Sequence[date | None] = (None, None),
    counts: Column | bool = True,
) -> dict:
    return {
        "row_kind": row_kind,
        "from_date": F.lit(period[0]).cast("date"),
        "to_date": F.lit(period[1]).cast("date"),
        "row_count": F.count_if(F.lit(counts)),
        "total_amount": F.sum(F.when(F.lit(counts), F.col("total_amount"))).cast(
            "decimal(28,2)"
        ),
    }
