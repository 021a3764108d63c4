"""Product sales rankings and days of stock cover."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs import job
from martwright.operators.joins import prepare_for_skew_join
from martwright.operators.ranking import filter_top_ranks
from martwright.plans import REPORT_DATE
from martwright.plans.orders import CANCELLED
from martwright.sources.inputs import read_input
from martwright.sources.scratch import materialize


def line_net_amount() -> Column:
    """Return the exact amount of an order line after discount, or null if its quantity or price is null."""
    return (
        F.col("quantity")
        * F.col("unit_price")
        * (1 - F.coalesce("discount", F.lit(0).cast("decimal(5,2)")))
    )


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return one category per product id, taking the maximum across duplicate rows."""
    return products.groupBy("product_id").agg(F.max("category").alias("category"))


@job
def category_top_products(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Rank products by revenue after discounts within each month and category, and keep the `top` ranks.

    Ties share a rank. Duplicate orders resolve to their earliest month and duplicate products to their
    maximum category, so the joins do not double-count lines.
    """
    order_months = (
        read_input(spark, data_dir, "raw_orders")
        .dropna(subset="order_date")
        .groupBy("order_id")
        .agg(F.trunc(F.min("order_date"), "month").alias("order_month"))
    )
    categories = get_product_categories(read_input(spark, data_dir, "raw_products"))
    sales = materialize(
        read_input(spark, data_dir, "raw_order_items")
        .dropna(subset=["product_id", "quantity", "unit_price"])
        .join(prepare_for_skew_join(order_months), "order_id")
        .groupBy("order_month", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(line_net_amount()).cast("decimal(38,4)").alias("net_revenue"),
        )
        .join(categories, "product_id", "left")
    )
    totals = sales.groupBy(
        F.col("order_month").alias("total_month"),
        F.col("category").alias("total_category"),
    ).agg(F.sum("net_revenue").alias("category_revenue"))
    return (
        filter_top_ranks(
            sales,
            ["order_month", "category"],
            F.desc("net_revenue"),
            top,
            "revenue_rank",
        )
        .join(
            totals, F.expr("order_month = total_month AND category <=> total_category")
        )
        .select(
            "order_month",
            "category",
            "product_id",
            "units",
            "net_revenue",
            "category_revenue",
            "revenue_rank",
        )
    )


@job
def product_stock_cover(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE, days: int = 90
) -> DataFrame:
    """Estimate each product's days of stock cover for reordering, based on its sales over the last `days` days.

    Cancelled orders are excluded. Cover is rounded up, and is null for products with no sales.
    """
    is_recent = F.col("order_date").between(
        run_date - timedelta(days=days - 1), run_date
    )
    is_cancelled = F.col("status").eqNullSafe(CANCELLED)
    eligible_orders = read_input(spark, data_dir, "raw_orders").filter(
        is_recent & ~is_cancelled
    )
    units_sold = (
        read_input(spark, data_dir, "raw_order_items")
        .join(
            prepare_for_skew_join(eligible_orders.select("order_id").distinct()),
            "order_id",
            "left_semi",
        )
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    # Decimal division keeps enough scale for the ceiling to be exact.
    days_of_cover = F.ceil(
        F.col("inventory").cast("decimal(10,0)") * days / F.col("units_sold")
    ).cast("bigint")
    return (
        read_input(spark, data_dir, "raw_products")
        .join(prepare_for_skew_join(units_sold), "product_id", "left")
        .select("product_id", "supplier_id", "inventory", "units_sold")
        .fillna(0, "units_sold")
        .withColumn("days_of_cover", F.when(F.col("units_sold") > 0, days_of_cover))
    )
