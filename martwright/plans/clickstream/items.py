"""Item-level purchases and refunds from the clickstream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.aggregates import total
from martwright.functions.payload import ExactJson
from martwright.jobs import job
from martwright.plans.products.sales import get_product_categories
from martwright.sources.inputs import read_input

PURCHASE, REFUND = "PURCHASE", "REFUND"
ITEMS_PATH = "$.commerce.items"


def explode_payload_items(events_df: DataFrame) -> DataFrame:
    """Explode each payload's item array into one row per item, adding `product_id` and `units`.

    `product_id` is the item's sku if it is a string. `units` is its qty if it is a 32-bit integer, and 0 otherwise.
    """
    payload = ExactJson(F.col("event_payload"))

    def get_item_field(key: str) -> Column:
        return F.try_variant_get("item", f"$.{key}", "variant")

    units = F.coalesce(payload.number(get_item_field("qty")).try_cast("int"), F.lit(0))
    exploded_df = events_df.withColumn(
        "item",
        F.explode(F.try_variant_get(payload.document, ITEMS_PATH, "array<variant>")),
    )
    items_df = exploded_df.withColumns(
        {"product_id": payload.string(get_item_field("sku")), "units": units}
    )
    return items_df.drop("event_payload", "item")


@job
def clickstream_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units bought, units refunded and distinct buyers by day and product."""
    events_df = read_input(spark, data_dir, "bi_raw_events").filter(
        F.col("event_type").isin(PURCHASE, REFUND)
    )
    is_purchase = F.col("event_type") == PURCHASE
    return (
        explode_payload_items(events_df)
        .groupBy(F.to_date("event_ts").alias("event_date"), "product_id")
        .agg(
            F.count("*").alias("item_count"),
            total(F.when(is_purchase, F.col("units"))).alias("units_bought"),
            total(F.when(~is_purchase, F.col("units"))).alias("units_refunded"),
            F.count_distinct(F.when(is_purchase, F.col("user_id"))).alias("buyers"),
        )
        .join(
            get_product_categories(read_input(spark, data_dir, "raw_products")),
            "product_id",
            "left",
        )
        .select(
            "event_date",
            "product_id",
            "category",
            "item_count",
            "units_bought",
            "units_refunded",
            "buyers",
        )
    )
