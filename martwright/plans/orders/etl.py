"""The daily orders job, and backfills that run it or one of its steps over a date range."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs import job
from martwright.plans.orders.mart import (
    OrdersMart,
    check_quality,
    is_visible_at,
    refresh_snapshot,
    get_snapshot_table,
)
from martwright.sources.inputs import read_input, require_input, require_landed
from martwright.sources.lock import exclusive_run
from martwright.sources.scratch import create_scratch_folder

T = TypeVar("T")
logger = logging.getLogger(__name__)

# Schedule: daily at 02:00, with a full load at the start of each month and two retries ten minutes apart.
MONTH_START_RUN = datetime(2024, 5, 1, 2)
NEXT_MONTH_START_RUN = datetime(2024, 6, 1, 2)
MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 600


def build_daily_schedule(
    first_run_ts: datetime, days: int
) -> list[tuple[datetime, datetime | None]]:
    """Return (run timestamp, previous run timestamp) pairs for `days` consecutive days."""
    timestamps = [
        None,
        *(first_run_ts + timedelta(days=offset) for offset in range(days)),
    ]
    return [
        (run_ts, previous_run_ts) for previous_run_ts, run_ts in pairwise(timestamps)
    ]


def with_retries(operation: Callable[[], T], retries: int, delay_seconds: float) -> T:
    """Call `operation`, retrying up to `retries` times. If all attempts fail, the last exception propagates."""
    for retries_left in range(retries, 0, -1):
        try:
            return operation()
        except Exception as error:
            logger.warning("Attempt failed, %d retries left: %s", retries_left, error)
            time.sleep(delay_seconds)
    return operation()


@contextmanager
def locked_mart(
    spark: SparkSession, target: str, upstream: Sequence[str]
) -> Iterator[OrdersMart]:
    """Open the mart under an exclusive lock.

    Fails without making changes if any `upstream` path has not landed or another run holds the lock.
    """
    for path in upstream:
        require_landed(spark, path)
    with exclusive_run(spark, f"{target}/lock"):
        yield OrdersMart(spark, target)


@job
def run_daily_orders(
    spark: SparkSession,
    data_dir: str,
    target: str,
    run_ts: datetime,
    previous_run_ts: datetime | None = None,
    upstream: Sequence[str] = (),
    retries: int = MAX_RETRIES,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Run the orders job for one day, and return its quality summary with the day's snapshot.

    The source must exist with no write in progress, and every `upstream` path must be marked as landed. Add the
    source to `upstream` to wait for its marker too. Each attempt reopens the mart, so a retry or restart resumes
    from persisted state only.
    """

    def run_once() -> DataFrame:
        require_input(spark, data_dir, "src_orders")
        with locked_mart(spark, target, upstream) as mart:
            mart.run(read_input(spark, data_dir, "src_orders"), run_ts, previous_run_ts)
            return mart.report(run_ts.date())

    return with_retries(run_once, retries, retry_delay_seconds)


@job
def orders_etl(
    spark: SparkSession,
    data_dir: str,
    first_run_ts: datetime = datetime(2024, 4, 29, 2),
    days: int = 5,
    target: str | None = None,
) -> DataFrame:
    """Run the daily job on consecutive days, and report each run's load, quality count and snapshot."""
    target = target or create_scratch_folder(spark)
    reports = [
        run_daily_orders(spark, data_dir, target, *run_times, retries=0)
        for run_times in build_daily_schedule(first_run_ts, days)
    ]
    return reduce(DataFrame.unionByName, reports)


@job
def orders_full_refresh(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = NEXT_MONTH_START_RUN,
    earlier_run_ts: datetime = MONTH_START_RUN,
    target: str | None = None,
) -> DataFrame:
    """Fully reload the mart through staging. An empty mart is first seeded as of `earlier_run_ts`."""
    source, mart = _open(spark, data_dir, target)
    if mart.orders.stored.is_empty:
        mart.load_full(
            source.dropna(subset="updated_at").filter(is_visible_at(earlier_run_ts)),
            earlier_run_ts,
        )
    mart.load_full(source, run_ts)
    return mart.orders.read()


@job
def orders_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    first_run_ts: datetime = MONTH_START_RUN,
    days: int = 3,
    target: str | None = None,
) -> DataFrame:
    """Run an initial full load, then on each following day upsert the changes since the previous run."""
    source, mart = _open(spark, data_dir, target)
    mart.load_full(source.filter(is_visible_at(first_run_ts)), first_run_ts)
    for run_ts, previous_run_ts in build_daily_schedule(first_run_ts, days)[1:]:
        mart.load_changes(source, run_ts, previous_run_ts)
    return mart.orders.read()


@job
def orders_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return the number of rows in a fully loaded mart that match `INVALID_ROW_CONDITION`.

    A fully loaded mart has one row per source row, so the check runs on the source instead. For a stored mart, see
    `check_orders_mart`.
    """
    return check_quality(read_input(spark, data_dir, "src_orders")).select(
        "invalid_rows"
    )


@job
def orders_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (date(2024, 5, 1), date(2024, 5, 2), date(2024, 5, 1)),
    target: str | None = None,
) -> DataFrame:
    """Refresh the snapshot for each given day from all source orders. Refreshing a day is idempotent."""
    orders = read_input(spark, data_dir, "src_orders")
    snapshot = get_snapshot_table(spark, target)
    for day in days:
        refresh_snapshot(snapshot, orders, day)
    return snapshot.read().drop("backfilled")


def _open(
    spark: SparkSession, data_dir: str, target: str | None
) -> tuple[DataFrame, OrdersMart]:
    return read_input(spark, data_dir, "src_orders"), OrdersMart(
        spark, target or create_scratch_folder(spark)
    )
