"""Customer behaviour reports: overall activity, repeat orders and cohort retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs import job
from martwright.operators.windows import SlicedWindow, lead, nulls_last
from martwright.plans import REPORT_TS
from martwright.plans.activity.variants import DAYS_VARIANT, is_activity_since
from martwright.sources.inputs import read_input


@job
def customer_overview(
    spark: SparkSession, data_dir: str, run_ts: datetime = REPORT_TS
) -> DataFrame:
    """Summarize orders, recent events and clicks per customer, including customers who have none.

    A customer with no activity in 90 days is inactive. Each table is pre-aggregated to one row per customer, so
    the joins neither fan out nor need another shuffle.
    """
    customers_df = read_input(spark, data_dir, "raw_customers").dropna(
        subset="customer_id"
    )
    order_metrics_df = (
        read_input(spark, data_dir, "raw_orders")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("total_amount").alias("total_spent"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    event_metrics_df = (
        read_input(spark, data_dir, "raw_events")
        .filter(is_activity_since(DAYS_VARIANT.first_day(run_ts)))
        .groupBy("customer_id")
        .agg(F.count("*").alias("recent_events"))
    )
    click_metrics_df = (
        read_input(spark, data_dir, "bi_raw_events")
        .groupBy(F.col("user_id").alias("customer_id"))
        .agg(
            F.count("*").alias("click_events"), F.max("event_ts").alias("last_click_ts")
        )
    )
    return (
        customers_df.groupBy("customer_id")
        .agg(F.max("name").alias("name"))
        .join(order_metrics_df, "customer_id", "left")
        .join(event_metrics_df, "customer_id", "left")
        .join(click_metrics_df, "customer_id", "left")
        .fillna(0, ["order_count", "total_spent", "recent_events", "click_events"])
        .withColumn("is_inactive", F.col("recent_events") == 0)
    )


@job
def customer_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each order with the customer's next order to measure the time between repeat purchases.

    The gap is in calendar days, and null for a customer's latest order. Timestamp ties are broken by order ID.
    """
    orders_df = read_input(spark, data_dir, "bi_orders").select(
        "customer_id", "order_id", "order_ts"
    )
    valid_orders_df = orders_df.dropna(subset=["customer_id", "order_ts"])
    window = SlicedWindow(
        valid_orders_df, ["customer_id"], ["order_ts", *nulls_last("order_id")]
    )
    return window.add(
        window.rows, next_order_id=lead("order_id"), next_order_ts=lead("order_ts")
    ).select(
        *orders_df.columns,
        "next_order_id",
        "next_order_ts",
        F.datediff("next_order_ts", "order_ts").alias("days_to_next")
    )


@job
def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention by signup month and months since signup.

    Each row has the number of customers who ordered, their share of the cohort, and their revenue. Duplicate
    customer IDs use the earliest signup date.
    """
    customer_cohorts_df = (
        read_input(spark, data_dir, "raw_customers")
        .filter("customer_id IS NOT NULL AND signup_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.trunc(F.min("signup_date"), "month").alias("cohort_month"))
    )
    monthly_revenue_df = (
        read_input(spark, data_dir, "raw_orders")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("order_month"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    return (
        monthly_revenue_df.join(customer_cohorts_df, "customer_id")
        .filter("order_month >= cohort_month")
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        )
        .join(
            customer_cohorts_df.groupBy("cohort_month").agg(
                F.count("*").alias("cohort_size")
            ),
            "cohort_month",
        )
        .select(
            "cohort_month",
            F.months_between("order_month", "cohort_month")
            .cast("int")
            .alias("months_since_signup"),
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"),
            "revenue",
        )
    )
