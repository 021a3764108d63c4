"""Table maintenance: reads, row deletion and small-file compaction."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs import job
from martwright.operators.layouts import (
    compact,
    partitioned_with_even_files,
    with_file_position,
)
from martwright.operators.merge import delete_where
from martwright.operators.ranges import read_between
from martwright.operators.upserts import UpsertTable, open_table
from martwright.session import get_shuffle_partitions
from martwright.sources.inputs import read_input
from martwright.sources.table import Layout, Table

DEFAULT_FILES_PER_TABLE = 200
MIN_FILE_LIMIT = 100
MIN_FILES_MERGED = 4


@job
def clickstream_even_files(
    spark: SparkSession,
    data_dir: str,
    max_rows: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the clickstream partitioned by day in evenly sized files, and return file statistics per partition.

    Peak days get more files rather than larger ones. The per-file limit `max_rows` defaults to 1/200 of the
    table's row count, with a minimum of 100 rows.
    """
    events = read_input(spark, data_dir, "bi_raw_events")
    max_rows = max_rows or max(
        MIN_FILE_LIMIT, math.ceil(events.count() / DEFAULT_FILES_PER_TABLE)
    )
    layout = partitioned_with_even_files("event_date", F.to_date("event_ts"), max_rows)
    stored_events = Table(spark, target, layout=layout).replace(events).scan()
    file_stats = stored_events.groupBy("event_date", F.input_file_name()).agg(
        F.count("*").alias("file_rows")
    )
    return file_stats.groupBy("event_date").agg(
        F.sum("file_rows").alias("row_count"),
        F.count("*").alias("file_count"),
        F.min("file_rows").alias("smallest_file_rows"),
        F.max("file_rows").alias("largest_file_rows"),
    )


@job
def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the table at `path`."""
    return open_table(spark, path).read()


@job
def read_period(spark: SparkSession, path: str, start: date, end: date) -> DataFrame:
    """Read a date-partitioned table from `start` (inclusive) to `end` (exclusive), pruning all other partitions."""
    return read_between(open_table(spark, path), start, end)


@job
def delete_rows(spark: SparkSession, path: str, condition: str) -> DataFrame:
    """Delete the rows matching a SQL condition from the table at `path`."""
    delete_where(_open_with_deltas_merged(spark, path), F.expr(condition))
    return read_table(spark, path)


@job
def compact_table(spark: SparkSession, path: str, order: Sequence[str]) -> DataFrame:
    """Compact the small files left by batch and streaming writes, and sort the table within partitions."""
    compact(_open_with_deltas_merged(spark, path), order)
    return read_table(spark, path)


@job
def orders_compaction(
    spark: SparkSession, data_dir: str, fragments: int = 64, target: str | None = None
) -> DataFrame:
    """Write the source orders as many small, unsorted files, then compact them into a few sorted by `order_ts`."""
    source = read_input(spark, data_dir, "src_orders")
    fragmented_layout = Layout(
        arrange=lambda df: df.repartition(get_shuffle_partitions(spark)),
        options={"maxRecordsPerFile": max(1, source.count() // fragments)},
    )
    table = Table(spark, target, layout=fragmented_layout).replace(source)
    files_before = table.read().select("_metadata.file_path").distinct().count()
    compacted = compact(table, ["order_ts"], math.ceil(files_before / MIN_FILES_MERGED))
    return with_file_position(
        compacted.read().withColumn("files_before", F.lit(files_before))
    )


def _open_with_deltas_merged(spark: SparkSession, path: str) -> Table:
    table = open_table(spark, path)
    return table.fold() if isinstance(table, UpsertTable) else table
