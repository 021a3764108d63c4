"""Order fulfilment: picking lists and shipping labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs import job
from martwright.sources.inputs import read_input

# Shipping label format. Widths and lengths are in characters.
NAME_WIDTH = 30
ADDRESS_WIDTH = 60
LABEL_SEPARATOR = " | "
ORDER_PREFIX_LENGTH = 3


@job
def order_product_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's picking list: a sorted array of product ids, with the line count and total quantity.

    Lines are pre-aggregated by product, so each order's group holds one entry per distinct product, not per line.
    Duplicate ids are expanded only in the output row.
    """
    product_totals = (
        read_input(spark, data_dir, "raw_order_items")
        .dropna(subset="order_id")
        .groupBy("order_id", "product_id")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )
    products = F.sort_array(
        F.collect_list(
            F.when(F.col("product_id").isNotNull(), F.struct("product_id", "lines"))
        )
    )
    repeated_ids = F.transform(
        products,
        lambda entry: F.array_repeat(entry["product_id"], entry["lines"].cast("int")),
    )
    return product_totals.groupBy("order_id").agg(
        F.flatten(repeated_ids).alias("product_ids"),
        F.sum("lines").alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
    )


@job
def order_shipping_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a 'name | address | country' label for each order, truncating the name and address to fit.

    The label is null if any part is null. An order that matches multiple customer rows gets one row per match.
    """
    customers = read_input(spark, data_dir, "raw_customers").select(
        "customer_id", F.substring("name", 1, NAME_WIDTH).alias("name"), "country"
    )
    separator = F.lit(LABEL_SEPARATOR)
    label = F.concat(
        "name",
        separator,
        F.substring("shipping_address", 1, ADDRESS_WIDTH),
        separator,
        "country",
    )
    return (
        read_input(spark, data_dir, "raw_orders")
        .join(customers, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            F.substr("order_id", F.lit(ORDER_PREFIX_LENGTH + 1)).alias("order_number"),
            label.alias("shipping_label"),
        )
    )
