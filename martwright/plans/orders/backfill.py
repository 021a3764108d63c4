"""Quality checks and snapshot backfills that run on a stored orders mart without reading its source."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs import job
from martwright.operators.ranges import read_between
from martwright.operators.upserts import open_table
from martwright.plans.orders.etl import (
    MONTH_START_RUN,
    build_daily_schedule,
    run_daily_orders,
)
from martwright.plans.orders.mart import (
    OrdersMart,
    check_quality,
    refresh_snapshot,
    get_snapshot_table,
)
from martwright.session import configure
from martwright.sources.scratch import create_scratch_folder


@job
def check_orders_mart(spark: SparkSession, orders: str) -> DataFrame:
    """Log and return the total and invalid row counts of the mart stored at `orders`."""
    return check_quality(open_table(spark, orders).read())


@job
def backfill_snapshots(
    spark: SparkSession, orders: str, snapshots: str, first_day: date, last_day: date
) -> DataFrame:
    """Rebuild the snapshots for `first_day` through `last_day` from the current state of the mart at `orders`.

    Returns the full `snapshots` table with the mart's invalid row count as an extra column. The mart is not modified.
    """
    if last_day < first_day:
        raise ValueError("the last day lies before the first")
    mart = open_table(configure(spark), orders)
    snapshot = get_snapshot_table(spark, snapshots)
    invalid_count = check_quality(mart.read()).select("invalid_rows")
    end_exclusive = last_day + timedelta(days=1)
    refresh_snapshot(
        snapshot,
        read_between(mart, first_day, end_exclusive),
        first_day,
        (end_exclusive - first_day).days,
        backfilled=True,
    )
    return snapshot.read().withColumn("invalid_rows", invalid_count.scalar())


@job
def orders_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    first_run_ts: datetime = MONTH_START_RUN,
    days: int = 3,
    first_day: date = date(2024, 4, 1),
    last_day: date = date(2024, 5, 1),
    target: str | None = None,
) -> DataFrame:
    """Run the daily job for `days` consecutive days, then backfill earlier snapshots from the resulting mart."""
    target = target or create_scratch_folder(spark)
    for run_times in build_daily_schedule(first_run_ts, days):
        run_daily_orders(spark, data_dir, target, *run_times, retries=0)
    mart = OrdersMart(spark, target)
    return backfill_snapshots(
        spark, mart.orders.stored.path, mart.snapshot.path, first_day, last_day
    )
