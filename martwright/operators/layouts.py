"""Physical table layouts for partition pruning and data skipping.

Layouts preserve the table's logical rows and avoid sending all rows of a hot key to a single task.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.partitions import hash_partition
from martwright.operators.cuts import pack_cut_points, with_bucket_index
from martwright.operators.ranges import PeriodPartitioning
from martwright.session import get_shuffle_partitions
from martwright.sources.scratch import materialize
from martwright.sources.table import WRITE_BUCKET, Layout, Table

MAX_CLUSTER_COLUMNS = 4
TARGET_FILE_BYTES = 256 << 20
MIN_FILE_BYTES = 4 << 20
SORT_BYTES_PER_TASK = 128 << 20
LOOKUP_PAGE_ROWS = 512
LOOKUP_ROW_GROUP_BYTES = 16 << 20
WRITERS_PER_PARTITION = 8
MAX_ADDITIONS = 64
MAX_RANK_BITS = 12
SAMPLES_PER_RANK = 32


def estimate_file_count(
    spark: SparkSession, size_bytes: int, min_files: int = 1
) -> int:
    """Estimate the file count for `size_bytes`, going below the target file size if cores would otherwise be idle."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_FILE_BYTES
    )
    return max(math.ceil(size_bytes / TARGET_FILE_BYTES), parallelism, min_files)


def estimate_file_count_for_sort(df: DataFrame, max_rows: int) -> int:
    """Estimate the minimum number of equal files of at most `max_rows` rows, each sortable in bounded task memory.

    Tasks sort rows uncompressed, so the size is measured from the data: eight bytes per column, string and
    binary lengths, and about 32 bytes of overhead per row. Assumes a flat schema.
    """
    lengths = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes = sum(lengths, F.lit(8 * len(df.columns) + 32).cast("bigint"))
    row_count, size_bytes = df.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first()
    return max(
        math.ceil(row_count / max_rows), math.ceil(size_bytes / SORT_BYTES_PER_TASK), 1
    )


def with_salt(df: DataFrame) -> DataFrame:
    """Add `WRITE_BUCKET`, a pseudo-random salt that, unlike `rand`, is deterministic across task retries.

    Rows read directly from Parquet are salted by file position, which distinguishes even exact duplicates.
    Other rows are salted by their values, so call this before a join or union. An existing salt is kept.
    """
    if WRITE_BUCKET in df.columns:
        return df
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            WRITE_BUCKET, F.xxhash64(metadata["row_index"], metadata["file_size"])
        )
    except AnalysisException:
        return df.withColumn(WRITE_BUCKET, F.xxhash64(*df.columns))


def compacted() -> Layout:
    """Rebalance to avoid small files when few rows are spread over many tasks, as with quarantined records."""
    return Layout(arrange=lambda df: df.hint("rebalance"))


def partitioned(
    name: str, derive: Column | None = None, few_values: bool = False
) -> Layout:
    """Partition by column value. Spark coalesces the writes of small partitions and splits those of large ones.

    Set `few_values` for low-cardinality columns, so even small partitions use several tasks and keep cores busy.
    """
    num_writers = WRITERS_PER_PARTITION if few_values else 1

    def rebalance(df: DataFrame) -> DataFrame:
        return df.withColumn(WRITE_BUCKET, F.spark_partition_id() % num_writers).hint(
            "rebalance", name, WRITE_BUCKET
        )

    return Layout(name, derive, rebalance)


def partitioned_by_period(partitioning: PeriodPartitioning) -> Layout:
    """Partition by calendar `period` and sort files by time, so single-day reads skip most of a partition."""
    base_layout = partitioned("period", few_values=True)

    def rebalance_and_sort(df: DataFrame) -> DataFrame:
        return base_layout.arrange(df).sortWithinPartitions(
            base_layout.partition, partitioning.column
        )

    return partitioning.over(replace(base_layout, arrange=rebalance_and_sort))


def clustered(
    columns: Sequence[str | Column],
    num_files: int | None = None,
    partition: str | None = None,
    derive: Column | None = None,
    nulls_last: bool = False,
) -> Layout:
    """Cluster rows into sorted, evenly sized files by ranges of `columns`, within each partition if partitioned.

    If `num_files` is omitted, Spark coalesces adjacent ranges to avoid small files. Keys too large for
    one range are split by salting.
    """
    _check_cluster_columns(columns)
    sort_fn = F.asc_nulls_last if nulls_last else F.asc_nulls_first
    sort_keys = [*([F.asc(partition)] if partition else []), *map(sort_fn, columns)]
    return Layout(
        partition,
        derive,
        lambda df: _range_partition_and_sort(df, sort_keys, num_files),
    )


def lookup_optimized(
    lookup_key: str, date_column: str, partition: str, grain: str = "month"
) -> Layout:
    """Emulate two indexes: partition by period for date filters, and cluster by `lookup_key` for point lookups.

    Small pages let a lookup skip most of a file, and a Bloom filter skips files that do not contain the value.
    """
    options = {
        "parquet.block.size": LOOKUP_ROW_GROUP_BYTES,
        "parquet.page.row.count.limit": LOOKUP_PAGE_ROWS,
        f"parquet.bloom.filter.enabled#{lookup_key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    return PeriodPartitioning(date_column, grain).over(
        replace(
            clustered([lookup_key, date_column], partition=partition), options=options
        )
    )


def sorted_within_files(columns: Sequence[str]) -> Layout:
    """Sort each file by a compound key with nulls last, without a shuffle."""
    return Layout(
        arrange=lambda df: df.sortWithinPartitions(*map(F.asc_nulls_last, columns))
    )


def z_ordered(columns: Sequence[str], num_files: int) -> Layout:
    """Cluster rows by Z-order so that each file covers a narrow range of every column in `columns`.

    Z-values are computed from sampled ranks rather than raw bytes. This weights strings and timestamps
    equally and prevents outliers from pushing all other values into one bucket.
    """
    _check_cluster_columns(columns)
    rank_bits = min(math.ceil(math.log2(num_files) / len(columns)) + 2, MAX_RANK_BITS)

    def sort_by_z_order(df: DataFrame) -> DataFrame:
        rank_columns = {f"_rank_{index}": name for index, name in enumerate(columns)}
        interleaved_bits = (
            f"shiftleft(bigint(bit_get({rank}, {bit})), {bit * len(rank_columns) + index})"
            for bit in range(rank_bits)
            for index, rank in enumerate(rank_columns)
        )
        ranked_df = _with_sampled_ranks(with_salt(df), rank_columns, 1 << rank_bits)
        z_values_df = ranked_df.withColumn(
            "_curve", F.expr(" | ".join(interleaved_bits))
        ).drop(*rank_columns)
        return _range_partition_and_sort(
            z_values_df, [F.asc("_curve"), *map(F.asc, columns)], num_files
        ).drop("_curve")

    return Layout(arrange=sort_by_z_order)


def partitioned_with_even_files(name: str, derive: Column, max_rows: int) -> Layout:
    """Partition by value, splitting partitions of any size into roughly equal files of at most `max_rows` rows."""
    # Rows are assigned to files pseudo-randomly, so target four standard deviations below the limit.
    target_rows = max((math.sqrt(max_rows + 4) - 2) ** 2, max_rows * 2 / 3)

    def repartition_by_file(df: DataFrame) -> DataFrame:
        num_files = F.when(F.count("*") <= max_rows, 1).otherwise(
            F.ceil(F.count("*") / target_rows)
        )
        file_counts_df = materialize(
            df.groupBy(F.col(name).alias("_partition")).agg(num_files.alias("_files"))
        )
        return (
            with_salt(df)
            .join(file_counts_df, F.col(name).eqNullSafe(F.col("_partition")))
            .select(*df.columns, F.pmod(WRITE_BUCKET, "_files").alias("file_slot"))
            .repartition(get_shuffle_partitions(df.sparkSession), name, "file_slot")
        )

    return Layout(
        name,
        derive,
        repartition_by_file,
        {"maxRecordsPerFile": max_rows},
        file_key="file_slot",
    )


def distributed(style: str, num_slices: int, key: str | None = None) -> Layout:
    """Partition by `slice_no` using round-robin ('even'), a hash of `key` ('key') or full replication ('all')."""
    if style == "even":
        round_robin = F.pmod(
            F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(num_slices)
        )
        return Layout("slice_no", round_robin.cast("int"))
    if style == "key" and key:
        return Layout("slice_no", hash_partition(key, num_slices))
    if style == "all":
        return Layout(
            "slice_no", F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1)))
        )
    raise ValueError("the style must be 'even', 'all', or 'key' with a key column")


def compact(
    table: Table, sort_keys: Sequence[str], max_files: int | None = None
) -> Table:
    """Compact a table into appropriately sized files, sorted within and across the files of each partition."""
    num_files = estimate_file_count(table.spark, table.size())
    layout = clustered(
        sort_keys,
        min(num_files, max_files or num_files),
        table.layout.partition,
        nulls_last=True,
    )
    target_layout = replace(layout, description=table.layout.description)
    return Table(table.spark, table.path, table.schema, target_layout).replace(
        table.scan()
    )


def merge_additions(table: Table) -> None:
    """Compact partitions where repeated appends have created enough directories to slow down file listing."""
    directory_counts = Counter(
        name if table.layout.partition else None for name in table.partitions
    )
    if fragmented_partitions := [
        name for name, count in directory_counts.items() if count > MAX_ADDITIONS
    ]:
        table.replace_partitions(
            fragmented_partitions, table.scan(fragmented_partitions)
        )


def with_file_position(df: DataFrame) -> DataFrame:
    """Add 1-based `file_no` (in write order) and `row_no` (within the file) columns to a file scan.

    Empty files, which Spark writes when the first task has no rows, are not numbered.
    """
    metadata = df.metadataColumn("_metadata")
    non_empty_files = df.select(metadata["file_name"]).distinct().collect()
    file_names = sorted(
        (name for [name] in non_empty_files), key=lambda name: (len(name), name)
    )
    if not file_names:
        return df.withColumns(
            {"file_no": F.lit(None).cast("int"), "row_no": F.lit(None).cast("bigint")}
        )
    files_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_name": file_names,
                "file_no": pa.array(range(1, len(file_names) + 1), pa.int32()),
            }
        )
    )
    numbered_df = df.withColumns(
        {"_name": metadata["file_name"], "row_no": metadata["row_index"] + 1}
    )
    return numbered_df.join(files_df, "_name").select(*df.columns, "file_no", "row_no")


def _check_cluster_columns(columns: Sequence[str]) -> None:
    if not 1 <= len(columns) <= MAX_CLUSTER_COLUMNS:
        raise ValueError(
            f"cluster by 1 to {MAX_CLUSTER_COLUMNS} columns, not {len(columns)}"
        )


def _range_partition_and_sort(
    df: DataFrame, sort_keys: Sequence[Column], num_files: int | None
) -> DataFrame:
    partitioned_df = with_salt(df).repartitionByRange(
        *([num_files] if num_files else []), *sort_keys, WRITE_BUCKET
    )
    return partitioned_df.drop(WRITE_BUCKET).sortWithinPartitions(*sort_keys)


def _with_sampled_ranks(
    df: DataFrame, rank_columns: Mapping[str, str], num_buckets: int
) -> DataFrame:
    """Add each rank column as the approximate quantile bucket of its source column, from 0 to `num_buckets` - 1."""

    def get_quantiles(values: Column) -> Column:
        positions = F.transform(
            F.sequence(F.lit(1), F.lit(num_buckets - 1)),
            lambda i: i / num_buckets * F.size(values),
        )
        return F.array_compact(
            F.transform(positions, lambda position: F.get(values, position.cast("int")))
        )

    sample_df = df.sample(
        min(1.0, SAMPLES_PER_RANK * num_buckets / max(df.count(), 1)), seed=0
    )
    sorted_df = sample_df.agg(
        *(
            F.sort_array(F.collect_list(column)).alias(rank)
            for rank, column in rank_columns.items()
        )
    )
    cut_points = sorted_df.select(
        *(
            pack_cut_points(get_quantiles(F.col(rank))).alias(rank)
            for rank in rank_columns
        )
    ).first()
    for rank, column in rank_columns.items():
        df = with_bucket_index(df, rank, F.col(column), cut_points[rank])
    return df
