"""Customer segmentation by spend and order count over the past year."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.labels import (
    DEFAULT_SPEND_SEGMENT,
    SPEND_SEGMENTS,
    spend_segment,
)
from martwright.jobs import job
from martwright.operators.joins import prepare_for_skew_join
from martwright.operators.layouts import clustered
from martwright.operators.ranking import ntile_from_position, with_rank_by_count
from martwright.operators.windows import (
    SlicedWindow,
    lag,
    nulls_last,
    row_number,
    running_sum,
)
from martwright.plans import REPORT_DATE
from martwright.sources.catalog import Database
from martwright.sources.inputs import read_input
from martwright.sources.scratch import materialize

LOOKBACK = timedelta(days=365)
QUARTILES = 4
DAYS_PER_MONTH = 30
TABLE = "customer_segmentation"


def recent_orders(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    """Return orders with a non-null customer id placed on or after `run_date - LOOKBACK`."""
    orders = read_input(spark, data_dir, "raw_orders")
    return orders.filter(
        F.col("customer_id").isNotNull() & (F.col("order_date") >= run_date - LOOKBACK)
    )


def compute_purchase_metrics(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate purchase metrics per customer id and name, as if joining customers, orders and line items.

    The full join is never built. Line items are counted per order and customer rows per id and name, and the
    counts act as weights, so duplicate join keys cause no fan-out. `spent_per_line` counts an order's total
    once per line item, as the join would; `spent_per_order` counts it once.
    """
    line_totals = items.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.count("quantity").alias("counted_lines"),
    )
    customer_metrics = (
        orders.join(prepare_for_skew_join(line_totals), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("total_amount").alias("spent_per_order"),
            F.sum(F.col("total_amount") * F.coalesce("lines", F.lit(1))).alias(
                "spent_per_line"
            ),
            F.max("order_date").alias("last_order_date"),
            F.min("order_date").alias("first_order_date"),
            F.try_divide(
                F.sum("units").cast("decimal(19,0)"), F.sum("counted_lines")
            ).alias("units_per_line"),
        )
    )
    customer_counts = customers.groupBy("customer_id", "name").agg(
        F.count("*").alias("copies")
    )
    weighted_spend = {
        name: (F.col(name) * F.col("copies")).cast("decimal(20,2)")
        for name in ("spent_per_order", "spent_per_line")
    }
    return (
        customer_counts.join(prepare_for_skew_join(customer_metrics), "customer_id")
        .withColumns(weighted_spend)
        .drop("copies")
    )


def segment_customers(metrics: DataFrame) -> DataFrame:
    """Rank and segment the output of `compute_purchase_metrics`, keeping customers who ordered on multiple days.

    Quartiles, order ranks and the next higher spend are computed before filtering; `segment_rank` is computed
    after. The job fails if a metric overflows its declared type.
    """
    customers = materialize(
        metrics.select(
            "customer_id",
            "name",
            "total_orders",
            F.col("spent_per_line").cast("decimal(12,2)").alias("total_spent"),
            "last_order_date",
            "first_order_date",
            F.col("units_per_line").cast("decimal(5,2)").alias("avg_items_per_order"),
        )
    )
    spend_window = _build_spend_window(customers, "total_spent")
    ranked = spend_window.add(
        spend_window.rows, position=row_number(), next_higher_spent=lag("total_spent")
    )
    repeat_customers = (
        _with_segment(ranked, spend_window.row_count)
        .withColumn(
            "customer_lifetime_days", F.datediff("last_order_date", "first_order_date")
        )
        .filter("customer_lifetime_days > 0")
    )
    if spend_window.is_cut:
        # A sliced window scans its input twice, so materialize to avoid recomputing the previous window.
        repeat_customers = materialize(repeat_customers)

    # Per-segment running counts over the same ordering avoid a window with only four huge partitions.
    segment_conditions = {
        f"members_{index}": F.col("customer_segment") == segment
        for index, segment in enumerate([*SPEND_SEGMENTS, DEFAULT_SPEND_SEGMENT])
    }
    with_counts = spend_window.add(
        repeat_customers,
        **{
            name: running_sum(condition.cast("int"))
            for name, condition in segment_conditions.items()
        },
    )
    daily_spend = F.col("total_spent") / F.nullif("customer_lifetime_days", F.lit(0))
    return with_rank_by_count(
        with_counts, customers, "total_orders", "order_rank"
    ).select(
        *customers.columns,
        "spend_quartile",
        "order_rank",
        "next_higher_spent",
        "customer_segment",
        "customer_lifetime_days",
        (daily_spend * DAYS_PER_MONTH).cast("decimal(10,2)").alias("monthly_avg_spend"),
        F.coalesce(
            *(
                F.when(condition, F.col(name))
                for name, condition in segment_conditions.items()
            )
        ).alias("segment_rank"),
    )


@job
def customer_segmentation(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write a table segmenting the past year's repeat customers into VIP, High Value, Regular and Standard.

    There is one row per customer id and name. An order's total is counted once per line item. The table is
    clustered by segment and customer.
    """
    segments = segment_customers(_read_purchase_metrics(spark, data_dir, run_date))
    catalog = Database(spark, target, database)
    catalog.replace_as(TABLE, segments, clustered(["customer_segment", "customer_id"]))
    return catalog.read(TABLE)


@job
def customer_segmentation_orders_once(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Show which customers are misclassified when order totals are counted once per line item.

    Returns each customer's segment by actual spend alongside their segment by per-line spend. Customers who
    ordered on only one day are included.
    """
    metrics = _read_purchase_metrics(spark, data_dir, run_date).withColumnRenamed(
        "spent_per_order", "total_spent"
    )
    columns = ["customer_id", "name", "total_orders", "total_spent", "spent_per_line"]

    def assign_segments(customers: DataFrame, spend_column: str) -> DataFrame:
        spend_window = _build_spend_window(materialize(customers), spend_column)
        return _with_segment(
            spend_window.add(spend_window.rows, position=row_number()),
            spend_window.row_count,
        )

    per_line = assign_segments(metrics.select(*columns), "spent_per_line")
    per_order = assign_segments(
        per_line.select(*columns, F.col("customer_segment").alias("segment_per_line")),
        "total_spent",
    )
    return per_order.select(
        *columns, "spend_quartile", "customer_segment", "segment_per_line"
    )


@job
def approx_spend_quartiles(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Assign annual spend quartiles using approximate boundaries, a cheaper alternative to exact ranking.

    Quartile 1 has the highest spend. Customers with equal spend always share a quartile.
    """
    orders = recent_orders(spark, data_dir, run_date).dropna(subset="total_amount")
    spend = materialize(
        orders.groupBy("customer_id").agg(F.sum("total_amount").alias("total_spent"))
    )
    boundaries = spend.approxQuantile(
        "total_spent", [i / QUARTILES for i in range(1, QUARTILES)], 0.001
    )
    boundary_flags = (
        (F.col("total_spent") <= boundary).cast("int") for boundary in boundaries
    )
    return spend.withColumn("spend_quartile", sum(boundary_flags, F.lit(1)))


def _read_purchase_metrics(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    customers = read_input(spark, data_dir, "raw_customers")
    items = read_input(spark, data_dir, "raw_order_items")
    return compute_purchase_metrics(
        customers, recent_orders(spark, data_dir, run_date), items
    )


def _build_spend_window(customers: DataFrame, spend_column: str) -> SlicedWindow:
    return SlicedWindow(
        customers, [], [*nulls_last(-F.col(spend_column)), "customer_id", "name"]
    )


def _with_segment(ranked: DataFrame, customer_count: int) -> DataFrame:
    quartile = ntile_from_position(F.col("position"), customer_count, QUARTILES)
    segment = spend_segment(F.col("spend_quartile"), F.col("total_orders"))
    return ranked.withColumn("spend_quartile", quartile).withColumn(
        "customer_segment", segment
    )
