"""Lifetime and rolling USD revenue per customer.

Orders are aggregated by customer and day before any window function runs. This limits skew, because each
window partition holds at most one row per calendar day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.aggregates import total
from martwright.functions.labels import DEFAULT_LOYALTY_TIER, loyalty_tier
from martwright.jobs import job
from martwright.operators.ranking import filter_top_ranks
from martwright.plans.orders import CANCELLED
from martwright.plans.revenue.currency import read_usd_orders

ROLLING_DAYS = 7


def find_top_revenue_days(usd_orders: DataFrame, top: int) -> DataFrame:
    """Return each customer's `top` days by revenue, including ties, with running totals and tier as of each day.

    The rolling total covers seven days with orders, not seven calendar days; a total of exactly 0 flags churn risk.
    Orders with a null customer id or timestamp form separate groups, which sort last.
    """
    customer_sort = F.asc_nulls_last("customer_id")
    date_sort = F.asc_nulls_last("order_date")
    window = Window.partitionBy("customer_id").orderBy(date_sort)
    running_totals = {
        "lifetime_revenue_usd": F.sum("revenue_usd").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "rev_7d_rolling_usd": F.sum("revenue_usd").over(
            window.rowsBetween(1 - ROLLING_DAYS, 0)
        ),
    }
    labels = {
        "loyalty_segment": loyalty_tier(F.col("lifetime_revenue_usd")),
        "risk_of_churn_flag": F.col("rev_7d_rolling_usd").eqNullSafe(0).cast("int"),
    }
    # Range-partition by customer so the windows, the ranking and the final sort share a single shuffle.
    daily_metrics = (
        _compute_daily_metrics(usd_orders)
        .repartitionByRange(customer_sort)
        .withColumns(running_totals)
    )
    top_days = filter_top_ranks(
        daily_metrics,
        ["customer_id"],
        F.desc_nulls_first("revenue_usd"),
        top,
        "daily_revenue_rank",
    )
    return top_days.withColumns(labels).orderBy(customer_sort, date_sort)


def compute_daily_revenue(usd_orders: DataFrame) -> DataFrame:
    """Sum revenue by customer and day, dropping rows with null keys and treating null amounts as 0."""
    return (
        usd_orders.dropna(subset=["customer_id", "order_ts"])
        .groupBy("customer_id", F.col("order_day").alias("order_date"))
        .agg(total("amount_usd").alias("revenue_usd"))
    )


def compute_customer_totals(usd_orders: DataFrame) -> DataFrame:
    """Return the order count, revenue and latest order timestamp for each non-null customer id."""
    return (
        usd_orders.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.sum("bookings").alias("orders_count"),
            total("amount_usd").alias("lifetime_revenue_usd"),
            F.max("order_ts").alias("last_order_ts"),
        )
    )


@job
def customer_lifetime_revenue(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return each customer's top days by USD revenue, with lifetime revenue and loyalty tier as of each day.

    See `find_top_revenue_days` for the metrics and `convert_to_usd` for the currency conversion. Rows are sorted
    by customer and day.
    """
    return find_top_revenue_days(read_usd_orders(spark, data_dir), top)


@job
def customer_revenue_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each customer's daily USD revenue over a trailing seven-day window and a centred three-row window."""
    window = Window.partitionBy("customer_id").orderBy("day_number")
    return (
        compute_daily_revenue(read_usd_orders(spark, data_dir))
        .withColumn("day_number", F.unix_date("order_date"))
        .withColumn(
            "calendar_7d_usd",
            F.sum("revenue_usd").over(window.rangeBetween(1 - ROLLING_DAYS, 0)),
        )
        .withColumn(
            "centred_3_rows_usd", F.sum("revenue_usd").over(window.rowsBetween(-1, 1))
        )
        .drop("day_number")
    )


@job
def loyalty_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer and day on which their loyalty tier changed, including downgrades due to refunds.

    Every customer starts in the lowest tier, and a large order can skip tiers.
    """
    window = Window.partitionBy("customer_id").orderBy("change_date")
    return (
        compute_daily_revenue(read_usd_orders(spark, data_dir))
        .withColumnRenamed("order_date", "change_date")
        .withColumn("lifetime_revenue_usd", F.sum("revenue_usd").over(window))
        .withColumn("loyalty_segment", loyalty_tier(F.col("lifetime_revenue_usd")))
        .withColumn(
            "previous_segment",
            F.lag("loyalty_segment", default=DEFAULT_LOYALTY_TIER).over(window),
        )
        .filter("previous_segment <> loyalty_segment")
        .select(
            "customer_id",
            "change_date",
            "previous_segment",
            "loyalty_segment",
            "lifetime_revenue_usd",
        )
    )


@job
def top_customers_by_revenue(
    spark: SparkSession, data_dir: str, top: int = 100
) -> DataFrame:
    """Return the `top` customers by lifetime USD revenue. Ties are broken by lowest customer id."""
    sort_order = [F.desc("revenue_usd"), F.asc("customer_id")]
    return (
        compute_customer_totals(read_usd_orders(spark, data_dir))
        .withColumnRenamed("lifetime_revenue_usd", "revenue_usd")
        .orderBy(*sort_order)
        .limit(top)
        .withColumn(
            "revenue_position", F.row_number().over(Window.orderBy(*sort_order))
        )
        .select("customer_id", "revenue_position", "revenue_usd", "orders_count")
    )


def _compute_daily_metrics(usd_orders: DataFrame) -> DataFrame:
    """Aggregate order, revenue and cancellation metrics by customer and day.

    Cancelled order ids are deduplicated separately, because a distinct count in the same aggregation would
    shuffle all orders twice.
    """
    is_cancelled = F.col("order_status") == CANCELLED
    cancellations = (
        usd_orders.filter(is_cancelled)
        .select("customer_id", "order_day", "order_id")
        .distinct()
    )
    return (
        usd_orders.withColumn(
            "cancelled_usd", F.when(is_cancelled, F.col("amount_usd")).otherwise(0)
        )
        .drop("order_id")
        .unionByName(cancellations, allowMissingColumns=True)
        .groupBy(
            "customer_id", F.col("order_day").cast("timestamp_ntz").alias("order_date")
        )
        .agg(
            F.sum("bookings").alias("orders_count"),
            F.sum("amount_usd").alias("revenue_usd"),
            F.sum("cancelled_usd").alias("cancelled_usd"),
            F.count("order_id").alias("cancelled_orders"),
            F.max("order_ts").alias("last_order_ts"),
        )
    )
