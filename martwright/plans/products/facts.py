"""Sales fact table at order line grain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs import job
from martwright.operators.joins import prepare_for_skew_join
from martwright.operators.layouts import partitioned_by_period
from martwright.operators.merge import build_key_match, get_latest_records
from martwright.operators.ranges import PeriodPartitioning
from martwright.operators.windows import SlicedWindow, row_number, running_sum
from martwright.plans.products.sales import line_net_amount, get_product_categories
from martwright.sources.inputs import read_input
from martwright.sources.table import Table

HEADER_COLUMNS = ("order_date", "total_amount", "customer_id")
LINE_COLUMNS = ("order_id", "product_id", "quantity")


def allocate_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each line with its order header, its `net_amount` and its pro rata share of the order total.

    Headers are deduplicated by keeping the greatest row by `HEADER_COLUMNS`. An order without lines gets one row
    with null line columns. Shares are weighted by positive net amount, or split equally if the order has none.
    Each share is the difference between two rounded running totals, so its rounding error is under one cent and
    an order's shares sum to its total.
    """
    headers = get_latest_records(
        orders.select("order_id", *HEADER_COLUMNS).dropna(subset="order_id"),
        ["order_id"],
        HEADER_COLUMNS,
    )
    net_amount = line_net_amount().cast("decimal(28,4)")
    weight = F.greatest(net_amount * 10_000, F.lit(0)).cast("decimal(27,0)")
    lines = items.select(
        *LINE_COLUMNS, net_amount.alias("net_amount"), weight.alias("weight")
    )
    order_stats = lines.groupBy("order_id").agg(
        F.sum("weight").alias("all_weight"), F.count("*").alias("all_lines")
    )

    order_window = SlicedWindow(
        lines, ["order_id"], ["net_amount", "product_id", "quantity"]
    )
    running_totals = order_window.add(
        order_window.rows,
        weight_so_far=running_sum("weight"),
        lines_so_far=row_number(),
    )
    total_cents = (F.col("total_amount") * 100).cast("decimal(10,0)")

    def allocate_cents(running_col: str, line_weight: Column, total_col: str) -> Column:
        after, before = (
            total_cents * bound.cast("decimal(27,0)")
            for bound in (F.col(running_col), F.col(running_col) - line_weight)
        )
        return F.call_function("div", after, F.col(total_col)) - F.call_function(
            "div", before, F.col(total_col)
        )

    weighted_cents = F.when(
        F.col("all_weight") > 0,
        allocate_cents("weight_so_far", F.col("weight"), "all_weight"),
    )
    allocated_amount = (
        weighted_cents.otherwise(
            allocate_cents("lines_so_far", F.lit(1), "all_lines")
        ).cast("decimal(10,0)")
        / 100
    )
    enriched_lines = running_totals.join(
        prepare_for_skew_join(headers.join(order_stats, "order_id")), "order_id", "left"
    )
    empty_orders = (
        build_key_match(items, ["order_id"])
        .others(headers)
        .withColumnRenamed("total_amount", "allocated_amount")
    )
    allocated_lines = enriched_lines.withColumn(
        "allocated_amount", allocated_amount.cast("decimal(10,2)")
    )
    return allocated_lines.select(
        *empty_orders.columns, *LINE_COLUMNS[1:], "net_amount"
    ).unionByName(empty_orders, allowMissingColumns=True)


@job
def sales_fact_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one fact row per order line, with country, category and an additive share of the order total.

    Duplicate customers and products resolve to their maximum country and category. The table is partitioned by month.
    """
    lines = allocate_totals(
        read_input(spark, data_dir, "raw_orders"),
        read_input(spark, data_dir, "raw_order_items"),
    )
    customers = read_input(spark, data_dir, "raw_customers")
    countries = customers.groupBy("customer_id").agg(F.max("country").alias("country"))
    facts = (
        lines.join(prepare_for_skew_join(countries), "customer_id", "left")
        .join(
            prepare_for_skew_join(
                get_product_categories(read_input(spark, data_dir, "raw_products"))
            ),
            "product_id",
            "left",
        )
        .select(
            *LINE_COLUMNS,
            "order_date",
            "customer_id",
            "country",
            "category",
            "net_amount",
            "allocated_amount",
        )
    )
    return (
        Table(
            spark,
            target,
            layout=partitioned_by_period(PeriodPartitioning("order_date", "month")),
        )
        .replace(facts)
        .read()
    )
