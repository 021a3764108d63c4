"""Table partitioning by time period, range, list, hash, load date or distribution style."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.labels import first_matching_label
from martwright.functions.partitions import hash_partition, list_partition
from martwright.jobs import job
from martwright.operators.layouts import distributed, partitioned
from martwright.operators.ranges import RangePartitioning, PeriodPartitioning
from martwright.operators.reconcile import occurrences
from martwright.operators.reshape import union_inherited_tables, union_with_source
from martwright.plans.orders.mart import is_visible_at
from martwright.session import run_concurrently
from martwright.sources.catalog import Database
from martwright.sources.inputs import read_input
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.table import Layout, Table

ORDER_DATE_BOUNDS = (
    date(2023, 1, 1),
    date(2023, 7, 1),
    date(2024, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
)
QUANTITY_BOUNDS = tuple(range(0, 101, 5))
SALES_REGIONS = {
    "americas": ("United States", "Canada", "Brazil"),
    "europe": ("Germany", "France", "Spain", "United Kingdom"),
    "asia_pacific": ("Japan", "India", "Australia"),
}


@job
def events_partition_by_month(
    spark: SparkSession, data_dir: str, grain: str = "month", target: str | None = None
) -> DataFrame:
    """Partition customer events by month, or by another time `grain`.

    Events with a null date share one partition. Returns the row count, date range and revenue per partition.
    """
    partition_column = f"event_{grain}"
    layout = PeriodPartitioning("event_date", grain).over(
        partitioned(partition_column, few_values=True)
    )
    table = Table(spark, target, layout=layout).replace(
        read_input(spark, data_dir, "raw_events")
    )
    return (
        table.scan()
        .groupBy(partition_column)
        .agg(
            F.count("*").alias("row_count"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.sum("revenue").alias("revenue"),
        )
    )


@job
def orders_partition_by_range(
    spark: SparkSession,
    data_dir: str,
    date_bounds: Sequence[date] = ORDER_DATE_BOUNDS,
    quantity_bounds: Sequence[int] = QUANTITY_BOUNDS,
    target: str | None = None,
) -> DataFrame:
    """Range-partition orders by date and order items by quantity, and return statistics per partition.

    Lower bounds are inclusive. Nulls and out-of-range values go to a default partition. The bounds are
    stored with each table, so `read_period` and `read_between` can prune partitions.
    """
    target = target or create_scratch_folder(spark)

    def write_and_summarize(
        table_name: str, column: str, bounds: Sequence
    ) -> tuple[str, DataFrame]:
        layout = RangePartitioning(column, bounds).over(
            partitioned("range_start", few_values=True)
        )
        table = Table(spark, f"{target}/{table_name}", layout=layout)
        by_range = (
            table.replace(read_input(spark, data_dir, table_name))
            .scan()
            .groupBy("range_start")
        )
        return table_name, by_range.agg(
            F.count("*").alias("row_count"),
            F.min(column).cast("string").alias("min_value"),
            F.max(column).cast("string").alias("max_value"),
        )

    steps = [
        partial(write_and_summarize, "raw_orders", "order_date", date_bounds),
        partial(write_and_summarize, "raw_order_items", "quantity", quantity_bounds),
    ]
    return union_with_source(dict(run_concurrently(spark, steps)), "table_name")


@job
def customers_partition_by_list(
    spark: SparkSession,
    data_dir: str,
    lists: Mapping[str, Sequence[str]] = SALES_REGIONS,
    target: str | None = None,
) -> DataFrame:
    """List-partition customers by sales region and return them with their partition name.

    `lists` maps each region to its countries. Nulls and countries without an exact match go to a default partition.
    """
    layout = partitioned(
        "partition_name", list_partition("country", lists), few_values=True
    )
    table = Table(spark, target, layout=layout)
    return table.replace(read_input(spark, data_dir, "raw_customers")).scan()


@job
def orders_partition_by_hash(
    spark: SparkSession,
    data_dir: str,
    partitions: int = 16,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Bucket orders and order items identically by order ID so they can be joined without a shuffle.

    Returns each order ID's bucket and its row count in each table. A bucketed join runs one task per bucket, so
    size `partitions` to the data volume.
    """
    catalog = Database(spark, target, database)
    bucket_layout = partitioned(
        "bucket", hash_partition("order_id", partitions), few_values=True
    )

    def write_bucketed(table_name: str) -> DataFrame:
        df = bucket_layout.apply(read_input(spark, data_dir, table_name)).drop("bucket")
        catalog.replace_bucketed(table_name, df, "order_id", partitions)
        # Spark appends the bucket ID to the name of each bucket file.
        bucket_id = F.regexp_extract(F.input_file_name(), r"_(\d+)\.[^/]*$", 1).cast(
            "int"
        )
        return catalog.read(table_name).select(
            "order_id", bucket_id.alias("partition_no")
        )

    orders, items = run_concurrently(
        spark,
        [
            partial(write_bucketed, "raw_orders"),
            partial(write_bucketed, "raw_order_items"),
        ],
    )
    return occurrences({"order_rows": orders, "item_rows": items})


def overwrite_load_partition(
    spark: SparkSession, target: str, df: DataFrame, load_date: date
) -> Table:
    """Overwrite only the `load_date` partition with `df`, regardless of the dates in the data."""
    table = Table(spark, target, layout=Layout("load_date"))
    return table.replace_partitions(
        [load_date], df.withColumn("load_date", F.lit(load_date))
    )


@job
def land_orders(
    spark: SparkSession, data_dir: str, target: str, load_date: date
) -> DataFrame:
    """Ingest source orders from `data_dir` into the `load_date` partition, replacing any earlier load for that date."""
    return overwrite_load_partition(
        spark, target, read_input(spark, data_dir, "src_orders"), load_date
    ).read([load_date])


@job
def orders_partition_by_ingestion(
    spark: SparkSession,
    data_dir: str,
    load_times: Sequence[datetime] = (
        datetime(2024, 5, 1, 2),
        datetime(2024, 5, 2, 2),
        datetime(2024, 6, 1, 2),
    ),
    reruns: Sequence[date] = (date(2024, 5, 2),),
    target: str | None = None,
) -> DataFrame:
    """Ingest source orders in successive loads partitioned by load date, then repeat the loads in `reruns`.

    Each row is assigned to the first load after its update time. Any remaining rows go to the last load.
    """
    source_df = read_input(spark, data_dir, "src_orders")
    target = target or create_scratch_folder(spark)
    *earlier_times, last_time = sorted(load_times)
    assigned_date = first_matching_label(
        ((str(time.date()), is_visible_at(time)) for time in earlier_times),
        str(last_time.date()),
    )
    for load_date in (*(time.date() for time in load_times), *reruns):
        table = overwrite_load_partition(
            spark, target, source_df.filter(assigned_date == str(load_date)), load_date
        )
    return table.read()


@job
def orders_distribution_styles(
    spark: SparkSession, data_dir: str, slices: int = 8, target: str | None = None
) -> DataFrame:
    """Compare the EVEN, KEY and ALL distribution styles by row count and distinct key count per slice.

    Orders are distributed round-robin (EVEN) and by customer (KEY). The small FX rates table is replicated to
    every slice (ALL).
    """
    target = target or create_scratch_folder(spark)
    all_slices = spark.range(0, slices, numPartitions=1).select(
        F.col("id").cast("int").alias("slice_no")
    )

    def write_and_summarize(
        style: str, table_name: str, key: str
    ) -> tuple[str, DataFrame]:
        table = Table(
            spark, f"{target}/{style}", layout=distributed(style, slices, key)
        )
        by_slice = (
            table.replace(read_input(spark, data_dir, table_name))
            .scan()
            .groupBy("slice_no")
        )
        slice_counts = by_slice.agg(
            F.count("*").alias("row_count"), F.count_distinct(key).alias("key_count")
        )
        return style, all_slices.join(slice_counts, "slice_no", "left").fillna(0)

    steps = [
        partial(write_and_summarize, "even", "bi_orders", "customer_id"),
        partial(write_and_summarize, "key", "bi_orders", "customer_id"),
        partial(write_and_summarize, "all", "bi_fx_rates", "currency_code"),
    ]
    return union_with_source(dict(run_concurrently(spark, steps)), "style")


@job
def orders_inherited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emulate table inheritance by unioning orders (the parent table) with order versions (the child table)."""
    return union_inherited_tables(
        {
            name: read_input(spark, data_dir, name)
            for name in ("bi_orders", "src_orders")
        }
    )
