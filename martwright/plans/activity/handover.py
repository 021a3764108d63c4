"""Publishing the activity table to downstream jobs that read it by path."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs import job
from martwright.operators.reshape import union_with_source
from martwright.plans import REPORT_TS
from martwright.plans.activity.tables import TABLE, rebuild_activity
from martwright.plans.activity.variants import DAYS_VARIANT
from martwright.plans.drills import SimulatedFailure, InterruptedDatabase
from martwright.sources.catalog import Database
from martwright.sources.scratch import materialize, create_scratch_folder
from martwright.sources.table import Table

INTERRUPTED_RUN_TS = datetime(2024, 5, 15, 12)


@job
def summarize_activity(spark: SparkSession, path: str) -> DataFrame:
    """Summarize the current version of the activity table at `path` by event type. No catalog is needed."""
    by_event_type = Table(spark, path).read().groupBy("event_type", "processed_date")
    return by_event_type.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.min("event_date").alias("first_event_date"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
    )


@job
def activity_table_handover(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (
        datetime(2024, 4, 30, 12),
        INTERRUPTED_RUN_TS,
        REPORT_TS,
    ),
    stopped_run_ts: datetime = INTERRUPTED_RUN_TS,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the activity table several times, interrupting one run, and summarize what a reader sees after each.

    The interrupted run writes its rows but never commits, so its summary matches the previous one.
    """
    target = target or create_scratch_folder(spark)
    summaries = {}
    for build_no, run_ts in enumerate(run_times, 1):
        catalog = (InterruptedDatabase if run_ts == stopped_run_ts else Database)(
            spark, target
        )
        with suppress(SimulatedFailure):
            rebuild_activity(catalog, data_dir, DAYS_VARIANT, run_ts)
        summaries[build_no] = materialize(
            summarize_activity(spark, f"{target}/{TABLE}")
        )
    return union_with_source(summaries, "after_build")
