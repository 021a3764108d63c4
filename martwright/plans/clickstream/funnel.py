"""Session metrics and purchase funnel conversion."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.aggregates import set_union, total
from martwright.functions.labels import (
    DEFAULT_FUNNEL_STAGE,
    FUNNEL_STAGES,
    funnel_stage,
)
from martwright.jobs import job
from martwright.operators.sessions import (
    SESSION_GAP_MINUTES,
    START,
    Measure,
    merge_partial_sessions,
    session_parts,
)
from martwright.plans import REPORT_DATE
from martwright.plans.clickstream.events import recent_events

SESSION_ATTRIBUTES = ("device_os", "app_version", "experiment_bucket")
# Maps each funnel flag to the measure that must be positive to set it.
FUNNEL_FLAGS = {
    "did_add_to_cart": "add_to_cart_events",
    "did_checkout": "checkout_events",
    "did_purchase": "session_revenue",
}


def build_funnel_measures() -> dict[str, Measure]:
    """Build the session-level aggregates. Device, version and bucket take the maximum across the session's events."""

    def sum_revenue(column_name: str) -> Column:
        return F.sum(column_name).cast("decimal(28,2)")

    return {
        "events_in_session": Measure(F.count("*"), F.sum),
        "event_types": Measure(F.collect_set("event_type"), set_union),
        **{name: Measure(F.max(name), F.max) for name in SESSION_ATTRIBUTES},
        "add_to_cart_events": Measure(
            F.count_if(F.col("event_type") == "ADD_TO_CART"), F.sum
        ),
        "checkout_events": Measure(
            F.count_if(F.col("event_type") == "CHECKOUT"), F.sum
        ),
        "session_revenue": Measure(total("commerce_value"), sum_revenue),
    }


def with_funnel_stage(sessions_df: DataFrame) -> DataFrame:
    """Add the distinct event type count and funnel stage to sessions aggregated with `build_funnel_measures`."""
    counted_df = sessions_df.withColumn(
        "event_types", F.size("event_types").cast("bigint")
    )
    return counted_df.withColumnRenamed(
        "event_types", "distinct_event_types"
    ).withColumn("funnel_stage", funnel_stage())


@job
def session_funnel(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Return one row per session in the last 30 days, with its measures and deepest funnel stage.

    Positive revenue counts as a purchase regardless of event type. Sessions are numbered within the 30-day window,
    so their numbers are not stable across runs. Rows are sorted by user (nulls last) and then by start time.
    """
    measures = build_funnel_measures()
    user_sort_key = F.asc_nulls_last("user_id")
    events_df = recent_events(spark, data_dir, run_date, SESSION_ATTRIBUTES)
    partial_sessions_df = session_parts(
        events_df, "user_id", "event_ts", measures, gap_minutes
    )
    # Range-partition by user so the session merge and the final sort share one shuffle.
    sessions_df = merge_partial_sessions(
        partial_sessions_df.repartitionByRange(user_sort_key),
        "user_id",
        measures,
        gap_minutes,
    )
    flagged_df = sessions_df.withColumns(
        {
            flag: (F.col(measure) > 0).cast("int")
            for flag, measure in FUNNEL_FLAGS.items()
        }
    )
    return with_funnel_stage(flagged_df).orderBy(user_sort_key, START)


@job
def daily_funnel_conversion(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Compute session counts per funnel stage and the conversion rate, by day and operating system.

    Each session is attributed to its start date and counted only in its deepest stage.
    """
    measures = build_funnel_measures()
    stages = [*FUNNEL_STAGES, DEFAULT_FUNNEL_STAGE]
    events_df = recent_events(spark, data_dir, run_date, SESSION_ATTRIBUTES)
    partial_sessions_df = session_parts(
        events_df, "user_id", "event_ts", measures, gap_minutes
    )
    return (
        with_funnel_stage(
            merge_partial_sessions(
                partial_sessions_df, "user_id", measures, gap_minutes
            )
        )
        .groupBy(F.to_date(START).alias("session_date"), "device_os")
        .agg(
            F.count("*").alias("session_count"),
            *(
                F.count_if(F.col("funnel_stage") == stage).alias(stage.lower())
                for stage in stages
            ),
            F.sum("session_revenue").alias("total_revenue"),
        )
        .withColumn("conversion_rate", F.col("purchased") / F.col("session_count"))
    )
