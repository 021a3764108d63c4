"""Upserts, deletes and summary restatements for stored orders."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from martwright.functions.dates import instant
from martwright.functions.partitions import period_partition
from martwright.jobs import job
from martwright.operators.layouts import partitioned_by_period, partitioned
from martwright.operators.merge import delete_where, build_key_match, refresh_groups
from martwright.operators.upserts import UpsertKey, UpsertTable
from martwright.plans.orders import CANCELLED
from martwright.plans.orders.etl import MONTH_START_RUN
from martwright.plans.orders.mart import (
    ORDER_MONTH_PARTITIONING,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_KEYS,
    is_visible_at,
    build_snapshot_aggregates,
    aggregate_daily_orders,
    with_snapshot_date,
)
from martwright.session import run_concurrently
from martwright.sources.inputs import read_input
from martwright.sources.schemas import ORDER_VERSIONS_SCHEMA, TEXT, build_schema
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.table import Table

# Sort columns that determine an order's latest version, in order of precedence.
VERSION_PRECEDENCE = (
    "updated_at",
    "order_status",
    "order_amount",
    "order_ts",
    "customer_id",
    "currency_code",
    "country_code",
)


class CurrentOrders:
    """The latest version of each order, plus a quarantine table for rows with a null order id."""

    def __init__(self, spark: SparkSession, folder: str):
        key = UpsertKey(["order_id"], precedence=VERSION_PRECEDENCE)
        self.orders = UpsertTable(
            spark,
            f"{folder}/orders",
            ORDER_VERSIONS_SCHEMA,
            key,
            ORDER_MONTH_PARTITIONING,
        )
        quarantine_schema = build_schema(*ORDER_VERSIONS_SCHEMA, batch=TEXT)
        self.quarantine = Table(
            spark, f"{folder}/quarantine", quarantine_schema, partitioned("batch")
        )

    def merge(self, versions: DataFrame, batch: str) -> None:
        """Merge a named batch. Replaying it overwrites its quarantine partition and changes nothing else."""
        null_key_rows = versions.filter(F.col("order_id").isNull()).withColumn(
            "batch", F.lit(batch)
        )
        write_tasks = [
            lambda: self.orders.upsert(versions.dropna(subset="order_id"), batch),
            lambda: self.quarantine.replace_partitions([batch], null_key_rows),
        ]
        run_concurrently(self.orders.spark, write_tasks)


class SummarizedOrders:
    """An orders table and its full daily summary. Each table's commit marker counts the batches applied to it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.orders = UpsertTable(
            spark,
            f"{folder}/orders",
            ORDER_VERSIONS_SCHEMA,
            UpsertKey(["order_id"]),
            ORDER_MONTH_PARTITIONING,
        )
        self.summary = Table(
            spark,
            f"{folder}/summary",
            build_schema(*SNAPSHOT_SCHEMA, restated=BooleanType()),
        )
        self.touched = Table(spark, f"{folder}/touched_groups")

    def load(self, orders: DataFrame) -> None:
        """Overwrite all orders and rebuild the summary."""
        summary = aggregate_daily_orders(self.orders.replace(orders, 0).read())
        self.summary.replace(summary.withColumn("restated", F.lit(False)), 0)

    def upsert(self, batch: DataFrame) -> None:
        """Upsert by order id and recompute the (day, country) groups that lose or gain a row.

        The affected groups are persisted first, so a call that fails after the upsert can be retried to finish
        updating the summary.
        """
        batch_number = self.summary.mark + 1
        if not self.orders.stored.has_reached(batch_number):
            replaced_rows = build_key_match(batch, ["order_id"]).matching(
                self.orders.read()
            )
            self.touched.replace(
                with_snapshot_date(replaced_rows.unionByName(batch))
                .select(*SNAPSHOT_KEYS)
                .distinct()
            )
            self.orders.upsert(batch, batch_number)
        affected_groups = self.touched.read()
        months = affected_groups.select(
            period_partition("snapshot_date", ORDER_MONTH_PARTITIONING.grain).cast(
                "string"
            )
        ).distinct()
        month_orders = with_snapshot_date(
            self.orders.read([month for [month] in months.collect()])
        )
        self.summary.replace(
            refresh_groups(
                self.summary.read(),
                month_orders,
                affected_groups,
                build_snapshot_aggregates(),
            ),
            batch_number,
        )


@job
def merge_order_versions(
    spark: SparkSession, data_dir: str, target: str, batch: str
) -> DataFrame:
    """Merge the order versions in `data_dir`, as the named batch, into a table of each order's latest version."""
    current_orders = CurrentOrders(spark, target)
    current_orders.merge(read_input(spark, data_dir, "src_orders"), batch)
    return current_orders.orders.read()


@job
def orders_upsert_latest(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = MONTH_START_RUN,
    target: str | None = None,
) -> DataFrame:
    """Upsert the batches before and after `split_at`, keeping the latest versions, then replay the first batch."""
    source = read_input(spark, data_dir, "src_orders")
    batches = {
        "earlier": source.filter(is_visible_at(split_at)),
        "later": source.filter(~is_visible_at(split_at)),
    }
    current_orders = CurrentOrders(spark, target or create_scratch_folder(spark))
    for batch_name in ("earlier", "later", "earlier"):
        current_orders.merge(batches[batch_name], batch_name)
    return current_orders.orders.read()


@job
def orders_delete_where(
    spark: SparkSession,
    data_dir: str,
    before: date = date(2024, 5, 1),
    target: str | None = None,
) -> DataFrame:
    """Load the source orders into a table, then delete the cancelled versions of orders placed before a date."""
    table = Table(
        spark,
        target,
        ORDER_VERSIONS_SCHEMA,
        partitioned_by_period(ORDER_MONTH_PARTITIONING),
    )
    table.replace(read_input(spark, data_dir, "src_orders"))
    delete_where(
        table,
        (F.col("order_status") == CANCELLED) & (F.col("order_ts") < instant(before)),
    )
    return table.read()


@job
def orders_snapshot_restatement(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = datetime(2024, 5, 15, 2),
    target: str | None = None,
) -> DataFrame:
    """Summarize the orders as of `split_at`, upsert the remaining rows, and restate only the affected groups."""
    source = read_input(spark, data_dir, "src_orders")
    summarized_orders = SummarizedOrders(spark, target or create_scratch_folder(spark))
    summarized_orders.load(source.filter(is_visible_at(split_at)))
    summarized_orders.upsert(source.filter(~is_visible_at(split_at)))
    return summarized_orders.summary.read()
