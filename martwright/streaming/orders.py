"""Streaming jobs that update tables from orders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from martwright.functions.labels import loyalty_tier
from martwright.jobs import job
from martwright.operators.ranges import PeriodPartitioning
from martwright.operators.upserts import UpsertKey, UpsertTable
from martwright.plans.orders.changes import CurrentOrders
from martwright.plans.orders.mart import (
    SNAPSHOT_SCHEMA,
    SNAPSHOT_KEYS,
    aggregate_daily_orders,
)
from martwright.plans.revenue.currency import convert_to_usd
from martwright.plans.revenue.lifetime import compute_customer_totals
from martwright.sources.inputs import read_input, stream_input
from martwright.sources.schemas import TEXT, TIMESTAMP, build_schema
from martwright.sources.scratch import cached
from martwright.streaming.runner import (
    NUM_DELIVERIES,
    process_available_batches,
    replay,
)

SNAPSHOT_STATE_PARTITIONS = 16
LOYALTY_SCHEMA = build_schema(
    customer_id=TEXT,
    orders_count=LongType(),
    lifetime_revenue_usd=DecimalType(38, 8),
    last_order_ts=TIMESTAMP,
    loyalty_segment=TEXT,
)


@job
def update_current_orders(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Upsert new order versions. A late-arriving version never overwrites a newer one."""
    current_orders = CurrentOrders(spark, target)

    def merge_batch(versions_df: DataFrame, marker: str) -> None:
        with cached(versions_df):
            current_orders.merge(versions_df, marker)

    process_available_batches(
        stream_input(spark, landing, "src_orders"),
        merge_batch,
        target,
        [current_orders.orders.stored],
    )
    return current_orders.orders.read()


@job
def update_daily_snapshot(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Aggregate new orders into the snapshot, upserting the totals for each affected day and country.

    The streaming state holds only one row per day and country, so it needs no eviction. Each batch contains
    the full totals for the groups it updates, so the write is idempotent.
    """
    key = UpsertKey(SNAPSHOT_KEYS, null_safe=True)
    partitioning = PeriodPartitioning("snapshot_date", "year")
    snapshot = UpsertTable(
        spark, f"{target}/daily_snapshot", SNAPSHOT_SCHEMA, key, partitioning
    )
    totals_df = aggregate_daily_orders(stream_input(spark, landing, "bi_orders"))
    process_available_batches(
        totals_df, snapshot.upsert, target, [snapshot.stored], SNAPSHOT_STATE_PARTITIONS
    )
    return snapshot.read()


@job
def update_loyalty_tiers(
    spark: SparkSession, landing: str, target: str, data_dir: str
) -> DataFrame:
    """Update customers' lifetime USD revenue and loyalty tier from new orders, using the FX rates in `data_dir`.

    Totals are kept in the streaming state, and each batch upserts only the customers whose totals changed.
    """
    partitioning = PeriodPartitioning("last_order_ts", "year")
    tiers = UpsertTable(
        spark,
        f"{target}/loyalty_tiers",
        LOYALTY_SCHEMA,
        UpsertKey(["customer_id"]),
        partitioning,
    )
    orders_df = convert_to_usd(
        stream_input(spark, landing, "bi_orders"),
        read_input(spark, data_dir, "bi_fx_rates"),
    )
    totals_df = compute_customer_totals(orders_df).withColumn(
        "loyalty_segment", loyalty_tier(F.col("lifetime_revenue_usd"))
    )
    process_available_batches(totals_df, tiers.upsert, target, [tiers.stored])
    return tiers.read()


@job
def stream_orders_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the order versions as a stream into a table of each order's latest version."""
    return replay(
        spark, data_dir, "src_orders", update_current_orders, target, deliveries
    )


@job
def stream_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the orders as a stream into a table of orders, revenue and cancellations per day and country."""
    return replay(
        spark, data_dir, "bi_orders", update_daily_snapshot, target, deliveries
    )


@job
def stream_loyalty_tiers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the orders as a stream into a table of each customer's lifetime revenue and loyalty tier."""
    return replay(
        spark,
        data_dir,
        "bi_orders",
        partial(update_loyalty_tiers, data_dir=data_dir),
        target,
        deliveries,
    )
