"""Jobs that build the activity table."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import subtract_months
from martwright.jobs import job
from martwright.operators.history import (
    is_open,
    reload_keyless_history,
    with_validity_period,
)
from martwright.operators.layouts import (
    clustered,
    lookup_optimized,
    estimate_file_count_for_sort,
    with_salt,
)
from martwright.plans import REPORT_TS
from martwright.plans.activity.variants import (
    ACTIVITY_SCHEMA,
    BOUNDED_MONTHS_VARIANT,
    CLUSTERED_MONTHS_VARIANT,
    DAYS_VARIANT,
    INSTANT_VARIANT,
    MONTHS_VARIANT,
    ActivityVariant,
)
from martwright.sources.catalog import Database
from martwright.sources.inputs import read_input
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.table import Table

TABLE = "customer_analytics"
# Upper bound on the target rows per file. The target is lowered if one task could not sort that many rows.
ROWS_PER_FILE = 10_000_000


@job
def customer_activity_days(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = REPORT_TS,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the activity table with 90 days of events, clustered for single-customer lookups.

    Revenue that overflows its type becomes null. There is no upper date bound, so future dates are kept.
    """
    return rebuild_activity(
        Database(spark, target, database), data_dir, DAYS_VARIANT, run_ts
    )


@job
def customer_activity_months(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = REPORT_TS,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the activity table with three calendar months of events, optimized for single-day reads.

    The table is partitioned by day and sorted by customer within partitions. Revenue is widened to decimal(38,9).
    """
    return rebuild_activity(
        Database(spark, target, database),
        data_dir,
        MONTHS_VARIANT,
        run_ts,
        partition="event_date",
    )


@job
def customer_activity_clustered_months(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = REPORT_TS,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the activity table with three calendar months of events, sorted by customer and unpartitioned."""
    return rebuild_activity(
        Database(spark, target, database), data_dir, CLUSTERED_MONTHS_VARIANT, run_ts
    )


@job
def customer_activity_instant(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = REPORT_TS,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load exactly three months of events into the activity table, truncating strings to their declared lengths.

    Dates are compared as midnight timestamps, so the boundary day is excluded unless the run is at midnight.
    The table is partitioned by month, with no fixed date range, and sorted by customer within partitions.
    `read_period` scans only the monthly partitions it needs.
    """
    return _load_with_declared_schema(
        Database(spark, target, database), data_dir, INSTANT_VARIANT, run_ts
    )


@job
def customer_activity_bounded_months(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = REPORT_TS,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load three calendar months of events, start date inclusive, into the table with declared VARCHAR lengths."""
    return _load_with_declared_schema(
        Database(spark, target, database), data_dir, BOUNDED_MONTHS_VARIANT, run_ts
    )


@job
def load_versioned_activity(
    spark: SparkSession, data_dir: str, run_ts: datetime, target: str
) -> DataFrame:
    """Reload the system-versioned activity table, retaining the previous rows as closed versions.

    Open and closed rows are in separate partitions, so a load never rewrites older history. Each partition is
    clustered by month and then customer, so lookups by either date or customer can skip most files.
    """
    activity_df = _build_activity_rows(spark, data_dir, INSTANT_VARIANT, run_ts)
    sort_columns = [F.trunc("event_date", "month"), "customer_id", "event_date"]
    layout = clustered(sort_columns, partition="is_open", derive=is_open())
    history_table = Table(
        spark, target, with_validity_period(*ACTIVITY_SCHEMA), layout
    ).create()
    reload_keyless_history(history_table, activity_df, run_ts)
    return history_table.read()


@job
def customer_activity_versioned(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = REPORT_TS,
    target: str | None = None,
) -> DataFrame:
    """Initialize a versioned activity table with loads one month before and at `run_ts`, and return all versions."""
    target = target or create_scratch_folder(spark)
    load_versioned_activity(spark, data_dir, subtract_months(run_ts, 1), target)
    return load_versioned_activity(spark, data_dir, run_ts, target)


def _build_activity_rows(
    spark: SparkSession, data_dir: str, variant: ActivityVariant, run_ts: datetime
) -> DataFrame:
    customers_df = read_input(spark, data_dir, "raw_customers")
    events_df = read_input(spark, data_dir, "raw_events")
    return variant.rows(customers_df, with_salt(events_df), run_ts)


def rebuild_activity(
    catalog: Database,
    data_dir: str,
    variant: ActivityVariant,
    run_ts: datetime,
    partition: str | None = None,
) -> DataFrame:
    """Overwrite the table, clustered by customer. If unpartitioned, the joined data size sets the file count."""
    activity_df = _build_activity_rows(catalog.spark, data_dir, variant, run_ts)
    num_files = (
        estimate_file_count_for_sort(
            activity_df.select(*ACTIVITY_SCHEMA.names), ROWS_PER_FILE
        )
        if partition is None
        else None
    )
    layout = replace(
        clustered(["customer_id"], num_files, partition),
        options={"maxRecordsPerFile": 2 * ROWS_PER_FILE},
    )
    catalog.replace_as(TABLE, activity_df, layout)
    return catalog.read(TABLE).select(*ACTIVITY_SCHEMA.names)


def _load_with_declared_schema(
    catalog: Database, data_dir: str, variant: ActivityVariant, run_ts: datetime
) -> DataFrame:
    activity_df = _build_activity_rows(catalog.spark, data_dir, variant, run_ts)
    catalog.create_and_load(
        TABLE,
        variant.schema,
        activity_df,
        lookup_optimized("customer_id", "event_date", "event_month"),
    )
    return catalog.read(TABLE).select(*ACTIVITY_SCHEMA.names)
