"""Sorting and clustering tables to enable data skipping."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs import job
from martwright.operators.layouts import (
    clustered,
    estimate_file_count,
    lookup_optimized,
    z_ordered,
    sorted_within_files,
    with_file_position,
)
from martwright.operators.ranges import read_between
from martwright.operators.reshape import union_with_source
from martwright.sources.inputs import input_size, read_input
from martwright.sources.table import Layout, Table


@job
def clickstream_cluster_by_user(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("user_id", "event_ts"),
    min_files: int = 16,
    target: str | None = None,
) -> DataFrame:
    """Cluster the clickstream by user and event time so single-user queries scan few files.

    Files are evenly sized, so a high-volume user spans several adjacent files. Returns each row with its file.
    """
    layout = clustered(
        columns,
        estimate_file_count(
            spark, input_size(spark, data_dir, "bi_raw_events"), min_files
        ),
    )
    return with_file_position(
        _write_and_scan(spark, data_dir, "bi_raw_events", layout, target)
    ).drop("row_no")


@job
def orders_compound_sort(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("country_code", "customer_id", "order_ts"),
    target: str | None = None,
) -> DataFrame:
    """Sort orders within each file by a compound sort key to speed up filters on its leading columns.

    Returns each row with its file and its position in that file.
    """
    return with_file_position(
        _write_and_scan(
            spark, data_dir, "bi_orders", sorted_within_files(columns), target
        )
    )


@job
def orders_interleaved_sort(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("customer_id", "order_ts"),
    min_files: int = 32,
    target: str | None = None,
) -> DataFrame:
    """Z-order the orders table so filters on any of `columns` can skip files.

    Returns each row with its file.
    """
    layout = z_ordered(
        columns,
        estimate_file_count(spark, input_size(spark, data_dir, "bi_orders"), min_files),
    )
    return with_file_position(
        _write_and_scan(spark, data_dir, "bi_orders", layout, target)
    ).drop("row_no")


@job
def events_indexed_lookup(
    spark: SparkSession,
    data_dir: str,
    customer_id: str = "C2",
    start: date = date(2024, 3, 1),
    end: date = date(2024, 3, 8),
    grain: str = "week",
    target: str | None = None,
) -> DataFrame:
    """Write events in a layout that emulates customer and date indexes, then look up a customer and a date range.

    `start` is inclusive and `end` is exclusive. `lookup_kind` identifies the lookup that returned each row.
    """
    events = Table(
        spark,
        target,
        layout=lookup_optimized("customer_id", "event_date", "period", grain),
    )
    events.replace(read_input(spark, data_dir, "raw_events"))
    customer_events = events.read().filter(F.col("customer_id") == customer_id)
    return union_with_source(
        {"customer": customer_events, "dates": read_between(events, start, end)},
        "lookup_kind",
    )


def _write_and_scan(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    layout: Layout,
    target: str | None,
) -> DataFrame:
    table = Table(spark, target, layout=layout)
    return table.replace(read_input(spark, data_dir, table_name)).scan()
