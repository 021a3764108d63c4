"""Jobs that audit relationships between tables without key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.labels import first_matching_label
from martwright.jobs import job
from martwright.operators.joins import prepare_for_skew_join
from martwright.operators.profile import estimate_frequent_values
from martwright.operators.reconcile import profile_join_cardinality
from martwright.operators.reshape import union_with_source
from martwright.plans.products.sales import line_net_amount
from martwright.sources.inputs import read_input
from martwright.sources.schemas import BASE_TABLE_SCHEMAS

# Maps each relationship to its child table, parent table and join keys.
RELATIONSHIPS = {
    "event_customer": ("raw_events", "raw_customers", ["customer_id"]),
    "order_customer": ("raw_orders", "raw_customers", ["customer_id"]),
    "item_order": ("raw_order_items", "raw_orders", ["order_id"]),
    "item_product": ("raw_order_items", "raw_products", ["product_id"]),
    "order_rate": ("bi_orders", "bi_fx_rates", ["currency_code", "rate_date"]),
}

# Candidate distribution key for each large table.
DISTRIBUTION_KEYS = {
    "bi_raw_events": "user_id",
    "raw_events": "customer_id",
    "bi_orders": "customer_id",
    "raw_order_items": "product_id",
}


@job
def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity and cardinality for the common joins, since no table enforces a key.

    For each relationship, counts the child rows with a null key, no parent or multiple parents, and the
    rows that the join would produce.
    """
    input_dfs = {
        name: read_input(spark, data_dir, name)
        for name in (*BASE_TABLE_SCHEMAS, "bi_fx_rates")
    }
    input_dfs["bi_orders"] = read_input(spark, data_dir, "bi_orders").withColumn(
        "rate_date", F.to_date("order_ts")
    )
    join_profiles = {
        name: profile_join_cardinality(
            input_dfs[child].select(*join_keys), input_dfs[parent].select(*join_keys)
        )
        for name, (child, parent, join_keys) in RELATIONSHIPS.items()
    }
    return union_with_source(join_profiles, "relationship")


@job
def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the customer, user and product IDs that would cause data skew under each table's distribution key.

    Reports every value, including null, in at least `min_share` of the rows. Values just below that may also appear.
    """
    hot_keys = {
        name: estimate_frequent_values(
            read_input(spark, data_dir, name), key, min_share
        )
        for name, key in DISTRIBUTION_KEYS.items()
    }
    return union_with_source(hot_keys, "table_name")


@job
def order_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order rows whose total does not match the sum of their line items.

    The finding is 'no_lines', 'incomplete' (a total, quantity or price is missing) or 'mismatch'. Line items are
    summed at full precision and then rounded to cents. Matching orders are excluded.
    """
    is_complete = (
        F.count_if(F.col("quantity").isNull() | F.col("unit_price").isNull()) == 0
    )
    line_totals_df = (
        read_input(spark, data_dir, "raw_order_items")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.when(is_complete, F.round(F.sum(line_net_amount()), 2))
            .cast("decimal(36,2)")
            .alias("lines_total"),
        )
    )
    finding_rules = [
        ("no_lines", F.col("line_count") == 0),
        ("incomplete", F.col("difference").isNull()),
        ("mismatch", F.col("difference") != 0),
    ]
    return (
        read_input(spark, data_dir, "raw_orders")
        .select("order_id", "total_amount")
        .join(prepare_for_skew_join(line_totals_df), "order_id", "left")
        .fillna(0, "line_count")
        .withColumn("difference", F.col("total_amount") - F.col("lines_total"))
        .withColumn("finding", first_matching_label(finding_rules))
        .dropna(subset="finding")
    )
