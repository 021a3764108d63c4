"""Marketing source attribution for customers and purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs import job
from martwright.operators.windows import (
    SlicedWindow,
    first_non_null,
    last_non_null,
    nulls_last,
)
from martwright.plans.activity.variants import DEFAULT_SOURCE
from martwright.sources.inputs import read_input


@job
def customer_source_lists(
    spark: SparkSession, data_dir: str, separator: str = "|"
) -> DataFrame:
    """List each customer's sources as a delimited string in first-seen order, e.g. 'email|search'.

    Sources with no date sort last. Events are pre-aggregated to one row per customer and source, so each
    customer's group contains only their distinct sources.
    """
    first_seen_df = (
        read_input(spark, data_dir, "raw_events")
        .dropna(subset="customer_id")
        .groupBy("customer_id", "source")
        .agg(F.min("event_date").alias("first_seen"))
    )
    source_entry = F.when(
        F.col("source").isNotNull(), F.struct(*nulls_last("first_seen"), "source")
    )
    source_list = F.array_join(
        F.sort_array(F.collect_list(source_entry))["source"], separator
    )
    return first_seen_df.groupBy("customer_id").agg(
        F.when(F.count("source") > 0, source_list).alias("source_list"),
        F.count("source").alias("source_count"),
    )


@job
def purchase_first_last_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to its first-touch and last-touch source.

    Touchpoints are all of the customer's dated events up to the purchase. If none has a source, 'direct' is used.
    """
    is_purchase = F.col("event_type") == "purchase"
    touchpoints_df = (
        read_input(spark, data_dir, "raw_events")
        .dropna(subset=["customer_id", "event_date"])
        .filter(is_purchase | F.col("source").isNotNull())
        .select(
            "customer_id",
            "event_id",
            "event_date",
            "revenue",
            "source",
            is_purchase.alias("is_purchase"),
        )
    )
    window = SlicedWindow(
        touchpoints_df,
        ["customer_id"],
        ["event_date", *nulls_last("event_id", "source")],
    )
    return (
        window.add(
            window.rows,
            first_source=first_non_null("source"),
            last_source=last_non_null("source"),
        )
        .filter("is_purchase")
        .select(
            "customer_id",
            "event_id",
            "event_date",
            "revenue",
            "first_source",
            "last_source",
        )
        .fillna(DEFAULT_SOURCE, ["first_source", "last_source"])
    )
