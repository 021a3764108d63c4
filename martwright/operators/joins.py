"""Helpers that prepare the smaller side of a join with a large or skewed table."""

from pyspark.sql import DataFrame

from martwright.session import get_shuffle_partitions

MAX_BROADCAST_ROWS_CONFIG_KEY = "spark.martwright.maxBroadcastRows"
MAX_BROADCAST_ROWS = 1_000_000


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key so that AQE can split a hot key on the other side.

    AQE splits a skewed join partition only if both sides come directly from a shuffle. An aggregate
    reuses its existing partitioning, which would leave all rows of the hot key in one task. This coalesce
    merges no partitions, but discards the known output partitioning to force a shuffle.
    """
    return aggregated_df.coalesce(
        get_shuffle_partitions(aggregated_df.sparkSession) + 1
    )


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which keeps both sides on the executors and can spill to disk.

    Spark decides what to broadcast from input file sizes. Exploded or highly compressed data can be hundreds
    of times larger in memory, and the driver would have to hold all of it.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table of narrow, fixed-size rows if its row count is within the threshold.

    This avoids shuffling the large side. Above the threshold, both sides are shuffled regardless of file size.
    """
    max_rows = int(
        df.sparkSession.conf.get(MAX_BROADCAST_ROWS_CONFIG_KEY, str(MAX_BROADCAST_ROWS))
    )
    return df.hint("broadcast") if df.count() <= max_rows else hint_sort_merge_join(df)
