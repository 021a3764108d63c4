"""Data quality metrics for the orders source: rule failures and late-arriving rows."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from martwright.functions.dates import instant
from martwright.jobs import job
from martwright.operators.profile import count_rule_failures
from martwright.operators.ranges import PeriodPartitioning
from martwright.operators.upserts import UpsertKey, UpsertTable
from martwright.plans.orders.etl import MONTH_START_RUN, NEXT_MONTH_START_RUN
from martwright.plans.orders.mart import INVALID_ROW_CONDITION, with_snapshot_date
from martwright.sources.inputs import read_input
from martwright.sources.schemas import TEXT, TIMESTAMP, build_schema

METRICS_SCHEMA = build_schema(
    rule_name=TEXT, failed_rows=LongType(), checked_rows=LongType(), run_ts=TIMESTAMP
)

# Maps each rule name to the SQL predicate that matches failing rows.
SOURCE_RULES = {
    "null_order_id": "order_id IS NULL",
    "negative_amount": "order_amount < 0",
    "invalid_row": INVALID_ROW_CONDITION,
    "null_order_ts": "order_ts IS NULL",
    "null_updated_at": "updated_at IS NULL",
}


@job
def orders_quality_metrics(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = NEXT_MONTH_START_RUN,
    rules: Mapping[str, str] = SOURCE_RULES,
    target: str | None = None,
) -> DataFrame:
    """Count failures per rule, upsert the counts into the metrics table by `run_ts`, and return the table."""
    failures = count_rule_failures(
        read_input(spark, data_dir, "src_orders"), rules
    ).withColumn("run_ts", instant(run_ts))
    metrics = UpsertTable(
        spark,
        target,
        METRICS_SCHEMA,
        UpsertKey(["run_ts"]),
        PeriodPartitioning("run_ts", "year"),
    )
    metrics.upsert(failures)
    return metrics.read()


@job
def orders_snapshot_shortfall(
    spark: SparkSession, data_dir: str, run_hour: int = MONTH_START_RUN.hour
) -> DataFrame:
    """Measure each day's snapshot completeness as of the same-day run, the next-day run and the run a week later.

    The daily job takes each snapshot early on the snapshot date and never restates it. These counts show
    how long a snapshot would need to be delayed to capture nearly all orders.
    """

    def count_visible_after(days: int) -> Column:
        run_ts = F.timestamp_add(
            "HOUR",
            F.lit(24 * days + run_hour),
            F.col("snapshot_date").cast("timestamp_ntz"),
        )
        return F.count_if(F.col("updated_at").isNull() | (F.col("updated_at") < run_ts))

    return (
        with_snapshot_date(read_input(spark, data_dir, "src_orders"))
        .groupBy("snapshot_date")
        .agg(
            count_visible_after(0).alias("rows_same_day"),
            count_visible_after(1).alias("rows_next_day"),
            count_visible_after(7).alias("rows_after_week"),
            F.count("*").alias("rows_final"),
        )
    )
