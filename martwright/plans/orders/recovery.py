"""Recovery drill that injects failures at two critical points of the daily job and retries it."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs import job
from martwright.plans.drills import InterruptedTable
from martwright.plans.orders.etl import (
    MONTH_START_RUN,
    MAX_RETRIES,
    build_daily_schedule,
    locked_mart,
    with_retries,
)
from martwright.plans.orders.mart import OrdersMart
from martwright.sources.inputs import read_input, require_input
from martwright.sources.scratch import create_scratch_folder


@job
def orders_etl_restart(
    spark: SparkSession,
    data_dir: str,
    first_run_ts: datetime = MONTH_START_RUN,
    days: int = 4,
    stopped_run_ts: datetime = datetime(2024, 5, 3, 2),
    target: str | None = None,
) -> DataFrame:
    """Run the daily job with two failures injected into one run, and return the fully recovered mart.

    The first failure occurs during the mart write, the second after it but before the snapshot is committed.
    """
    source, target = read_input(
        spark, data_dir, "src_orders"
    ), target or create_scratch_folder(spark)
    failure_injectors = [_inject_orders_failure, _inject_snapshot_failure]

    def attempt_run(run_ts: datetime, previous_run_ts: datetime | None) -> None:
        require_input(spark, data_dir, "src_orders")
        with locked_mart(spark, target, upstream=()) as mart:
            if run_ts == stopped_run_ts and failure_injectors:
                failure_injectors.pop(0)(mart)
            mart.run(source, run_ts, previous_run_ts)

    for run in build_daily_schedule(first_run_ts, days):
        with_retries(partial(attempt_run, *run), MAX_RETRIES, delay_seconds=0)
    return OrdersMart(spark, target).orders.read()


def _inject_orders_failure(mart: OrdersMart) -> None:
    mart.orders.stored = InterruptedTable(mart.orders.stored)


def _inject_snapshot_failure(mart: OrdersMart) -> None:
    mart.snapshot = InterruptedTable(mart.snapshot)
