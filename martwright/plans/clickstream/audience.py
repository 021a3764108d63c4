"""Active user counts and A/B experiment results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.aggregates import total
from martwright.jobs import job
from martwright.operators.sketches import (
    build_daily_sketches,
    estimate_rolling_distinct,
)
from martwright.plans import REPORT_DATE
from martwright.plans.clickstream.events import recent_events
from martwright.sources.inputs import read_input
from martwright.sources.scratch import materialize
from martwright.sources.table import Table

ACTIVE_PERIODS = {"users_1d": 1, "users_7d": 7, "users_30d": 30}


@job
def approx_active_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate 1-, 7- and 30-day active users by storing and merging daily sketches instead of user IDs.

    Returns one row per day that has events with a non-null user. Event counts are exact; user counts have ~1% error.
    """
    events_df = read_input(spark, data_dir, "bi_raw_events").select(
        "user_id", F.to_date("event_ts").alias("event_date")
    )
    sketch_table = Table(spark, target).replace(
        build_daily_sketches(events_df, "event_date", "user_id")
    )
    estimates_df = estimate_rolling_distinct(
        sketch_table.read(), "event_date", ACTIVE_PERIODS
    )
    return estimates_df.withColumnRenamed("row_count", "event_count")


@job
def experiment_bucket_results(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    control: str = "control",
) -> DataFrame:
    """Compute users, buyers, revenue and lift over `control` for each experiment bucket.

    A buyer is a user with positive 30-day revenue. A user seen in multiple buckets is assigned to the maximum
    bucket value and also counted as mixed. Lift is null if the control bucket has no buyers.
    """
    users_df = (
        recent_events(spark, data_dir, run_date, ["experiment_bucket"])
        .dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.max("experiment_bucket").alias("experiment_bucket"),
            (F.min("experiment_bucket") != F.max("experiment_bucket")).alias(
                "is_mixed"
            ),
            total("commerce_value").alias("revenue"),
        )
    )
    bucket_metrics_df = materialize(
        users_df.dropna(subset="experiment_bucket")
        .groupBy("experiment_bucket")
        .agg(
            F.count("*").alias("user_count"),
            F.count_if("is_mixed").alias("mixed_users"),
            F.count_if(F.col("revenue") > 0).alias("buyers"),
            F.sum("revenue").alias("total_revenue"),
        )
        .withColumn("conversion_rate", F.col("buyers") / F.col("user_count"))
    )
    control_rate = (
        bucket_metrics_df.filter(F.col("experiment_bucket") == control)
        .select("conversion_rate")
        .scalar()
    )
    return bucket_metrics_df.withColumn(
        "lift", F.try_divide("conversion_rate", control_rate)
    )
