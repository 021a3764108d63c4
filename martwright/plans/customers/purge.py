"""Jobs that purge closed accounts and their dependent rows from stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs import job
from martwright.operators.merge import build_key_match, get_latest_records
from martwright.operators.reshape import union_with_source
from martwright.plans.customers.history import ACCOUNT_CHANGE_LOG
from martwright.session import run_concurrently
from martwright.sources.inputs import read_input
from martwright.sources.scratch import materialize, create_scratch_folder
from martwright.sources.table import Table

ORDERS = "raw_orders"
LINES = "raw_order_items"
REFERRALS = "customer_referrals"
# Maps each table to the ID column that identifies its rows to purge.
ID_COLUMNS = {
    LINES: "order_id",
    "raw_customers": "customer_id",
    "raw_events": "customer_id",
    ORDERS: "customer_id",
    "bi_raw_events": "user_id",
    REFERRALS: "customer_id",
}


def find_closed_accounts(changes_df: DataFrame) -> DataFrame:
    """Return the IDs of customers whose latest change is a delete."""
    order_columns = [ACCOUNT_CHANGE_LOG.time, ACCOUNT_CHANGE_LOG.sequence]
    latest_df = get_latest_records(
        changes_df.select("customer_id", *order_columns, "change_type"),
        ["customer_id"],
        order_columns,
    )
    return latest_df.filter(ACCOUNT_CHANGE_LOG.is_delete).select("customer_id")


@job
def purge_closed_accounts(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Purge closed accounts from the tables in `target`, based on the change log in `data_dir`.

    Line items are deleted along with the last order that has their order ID, and closed referrers are set to null.
    Line items are purged before orders, so an interrupted purge can be rerun. Previous table versions are not kept;
    files from earlier runs are logged for removal. Returns before/after row counts and remaining ID counts per table.
    """
    closed_ids_df = materialize(
        find_closed_accounts(read_input(spark, data_dir, "customer_changes"))
    )
    tables = {name: Table(spark, f"{target}/{name}") for name in ID_COLUMNS}
    orders_df = tables[ORDERS].read().select("order_id", "customer_id")
    closed_account_match = build_key_match(closed_ids_df, ["customer_id"])
    orders_to_purge_df = build_key_match(
        closed_account_match.others(orders_df), ["order_id"]
    ).others(closed_account_match.matching(orders_df))

    reports = {
        LINES: _purge(
            LINES,
            tables.pop(LINES),
            materialize(orders_to_purge_df.select("order_id").distinct()),
        )
    }
    purge_tasks = [
        partial(_purge, name, table, closed_ids_df) for name, table in tables.items()
    ]
    return union_with_source(
        reports | dict(zip(tables, run_concurrently(spark, purge_tasks))), "table_name"
    )


@job
def closed_accounts_purge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Copy the six tables that contain customer data, then purge closed accounts from the copies."""
    target = target or create_scratch_folder(spark)
    input_dfs = {name: read_input(spark, data_dir, name) for name in ID_COLUMNS}
    run_concurrently(
        spark,
        [
            partial(Table(spark, f"{target}/{name}").replace, df)
            for name, df in input_dfs.items()
        ],
    )
    return purge_closed_accounts(spark, data_dir, target)


def _purge(name: str, table: Table, ids: DataFrame) -> DataFrame:
    """Delete the rows matching `ids`, which must be distinct. The table is not rewritten if nothing matches."""
    joined_df = table.scan().join(
        ids.toDF("_erased"), F.col(ID_COLUMNS[name]) == F.col("_erased"), "left"
    )
    is_retained = F.col("_erased").isNull()
    is_updated = F.lit(False)
    if name == REFERRALS:
        is_updated = F.col("_referrer").isNotNull()
        joined_df = joined_df.join(
            ids.toDF("_referrer"), F.col("referrer_id") == F.col("_referrer"), "left"
        )
        joined_df = joined_df.withColumn(
            "referrer_id", F.when(~is_updated, F.col("referrer_id"))
        )

    initial_count, retained_count, updated_count = joined_df.agg(
        F.count("*"), F.count_if(is_retained), F.count_if(is_retained & is_updated)
    ).first()
    if updated_count or retained_count < initial_count:
        table.replace(joined_df.filter(is_retained))
    table.release_previous()
    return table.read().agg(
        F.lit(initial_count).cast("bigint").alias("rows_before"),
        (initial_count - F.count("*")).alias("rows_removed"),
        F.lit(updated_count).cast("bigint").alias("rows_changed"),
        F.count("*").alias("rows_after"),
        F.count_distinct(ID_COLUMNS[name]).alias("ids_after"),
    )
