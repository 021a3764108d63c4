"""The customer history table (SCD Type 2) and point-in-time customer reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import instant
from martwright.functions.partitions import period_partition
from martwright.jobs import job
from martwright.operators.asof import asof_join
from martwright.operators.history import ChangeLog, as_of, with_validity_period
from martwright.operators.ranges import PeriodPartitioning
from martwright.operators.upserts import UpsertKey, UpsertTable
from martwright.plans import REPORT_TS
from martwright.sources.inputs import read_input
from martwright.sources.schemas import CUSTOMER_CHANGES_SCHEMA

ACCOUNT_CHANGE_LOG = ChangeLog(
    key="customer_id",
    time="changed_at",
    sequence="change_id",
    values=("name", "country", "segment"),
    is_delete="change_type = 'D'",
)


def get_history_table(spark: SparkSession, path: str | None) -> UpsertTable:
    """Return the customer history table, partitioned by the year of `valid_to`."""
    schema = with_validity_period(
        *(
            CUSTOMER_CHANGES_SCHEMA[name]
            for name in (ACCOUNT_CHANGE_LOG.key, *ACCOUNT_CHANGE_LOG.values)
        )
    )
    return UpsertTable(
        spark,
        path,
        schema,
        UpsertKey([ACCOUNT_CHANGE_LOG.key, "valid_from"]),
        PeriodPartitioning("valid_to", "year"),
    )


@job
def merge_customer_changes(
    spark: SparkSession, data_dir: str, target: str | None
) -> DataFrame:
    """Merge the account changes in `data_dir` into the history table. Batches must be merged in order."""
    history_table = get_history_table(spark, target)
    ACCOUNT_CHANGE_LOG.merge_next(
        history_table, read_input(spark, data_dir, "customer_changes")
    )
    return history_table.read()


@job
def customer_history(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = datetime(2024, 1, 1),
    target: str | None = None,
) -> DataFrame:
    """Build the customer history table from the changes before `split_at`, then merge the remaining changes."""
    changes_df = read_input(spark, data_dir, "customer_changes")
    is_before_split = F.col("changed_at") < instant(split_at)
    history_table = get_history_table(spark, target)
    ACCOUNT_CHANGE_LOG.merge_next(history_table, changes_df.filter(is_before_split))
    ACCOUNT_CHANGE_LOG.merge_next(history_table, changes_df.filter(~is_before_split))
    return history_table.read()


@job
def customers_as_of(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = (
        datetime(2023, 1, 1),
        datetime(2024, 1, 1),
        REPORT_TS,
    ),
    target: str | None = None,
) -> DataFrame:
    """Return a customer snapshot as of each timestamp in `moments`, from a single history table.

    Changes made exactly at the snapshot time are included. Deleted customers are excluded.
    """
    return as_of(merge_customer_changes(spark, data_dir, target), moments)


@job
def revenue_by_historic_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly orders and revenue by the customer's segment at order time.

    Orders placed before an account was created or after it was deleted have `customer_known` false. Revenue is
    reported in its original currency.
    """
    orders_df = read_input(spark, data_dir, "bi_orders").select(
        "customer_id", "order_ts", "order_amount", "currency_code"
    )
    valid_orders_df = orders_df.dropna(subset="order_ts")
    account_exists = ~F.expr(ACCOUNT_CHANGE_LOG.is_delete)
    changes_df = read_input(spark, data_dir, "customer_changes").select(
        "customer_id",
        "changed_at",
        "change_id",
        account_exists.alias("exists"),
        F.when(account_exists, F.col("segment")).alias("segment"),
    )
    return (
        asof_join(
            valid_orders_df,
            changes_df,
            ["customer_id"],
            "order_ts",
            "changed_at",
            tiebreak=["change_id"],
        )
        .groupBy(
            period_partition("order_ts", "month").alias("order_month"),
            F.col("exists").eqNullSafe(True).alias("customer_known"),
            "segment",
            "currency_code",
        )
        .agg(F.count("*").alias("order_count"), F.sum("order_amount").alias("revenue"))
    )
