"""Streaming jobs that update tables from customer events and account changes."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs import job
from martwright.operators.layouts import partitioned
from martwright.plans import REPORT_TS
from martwright.plans.activity.variants import (
    ACTIVITY_SCHEMA,
    DAYS_VARIANT,
    is_activity_since,
)
from martwright.plans.customers.history import ACCOUNT_CHANGE_LOG, get_history_table
from martwright.sources.inputs import read_input, stream_input
from martwright.sources.schemas import CUSTOMER_CHANGES_SCHEMA
from martwright.sources.scratch import cached
from martwright.sources.table import Table
from martwright.streaming.runner import (
    NUM_DELIVERIES,
    process_available_batches,
    replay,
)


@job
def update_customer_activity(
    spark: SparkSession,
    landing: str,
    target: str,
    data_dir: str,
    run_ts: datetime = REPORT_TS,
) -> DataFrame:
    """Append new events from the last 90 days to the activity table, enriched with customer names from `data_dir`."""
    activity = Table(
        spark, f"{target}/activity", ACTIVITY_SCHEMA, partitioned("event_date")
    )
    customers_df = read_input(spark, data_dir, "raw_customers")
    events_df = stream_input(spark, landing, "raw_events").filter(
        is_activity_since(DAYS_VARIANT.first_day(run_ts))
    )

    def append_batch(batch_df: DataFrame, marker: str) -> None:
        activity.append_once(DAYS_VARIANT.rows(customers_df, batch_df, run_ts), marker)

    process_available_batches(
        events_df.drop("event_id", "device", "location"),
        append_batch,
        target,
        [activity],
    )
    return activity.read()


@job
def update_customer_history(
    spark: SparkSession, landing: str, target: str
) -> DataFrame:
    """Merge new account changes into the history table. A late change may split, merge or remove versions.

    Every change is also appended to a change log, which is used to rebuild each customer's history from the
    first affected version onward.
    """
    change_log = Table(spark, f"{target}/changes", CUSTOMER_CHANGES_SCHEMA)
    history = get_history_table(spark, f"{target}/history")

    def merge_batch(changes_df: DataFrame, marker: str) -> None:
        with cached(changes_df):
            change_log.append_once(changes_df, marker)
            ACCOUNT_CHANGE_LOG.merge_late(history, changes_df, change_log.read())

    process_available_batches(
        stream_input(spark, landing, "customer_changes"),
        merge_batch,
        target,
        [change_log],
    )
    return history.read()


@job
def stream_customer_activity(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = REPORT_TS,
    target: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the customer events as a stream into the activity table, enriched with customer names."""
    update_fn = partial(update_customer_activity, data_dir=data_dir, run_ts=run_ts)
    return replay(spark, data_dir, "raw_events", update_fn, target, deliveries)


@job
def stream_customer_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the account changes, including late and duplicate ones, as a stream into the history table."""
    return replay(
        spark, data_dir, "customer_changes", update_customer_history, target, deliveries
    )
