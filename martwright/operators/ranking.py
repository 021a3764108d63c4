"""Exact ntiles, ranks and medians without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.windows import SlicedWindow, row_number


def ntile_from_position(position: Column, row_count: int, num_tiles: int) -> Column:
    """Return the 1-based tile for a position among `row_count` rows. Earlier tiles get the remainder, as in NTILE."""
    tile_size, remainder = divmod(row_count, num_tiles)
    tile_ends = (
        tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
    )
    return sum(((position > end).cast("int") for end in tile_ends), F.lit(1))


def with_rank_by_count(
    df: DataFrame, population_df: DataFrame, count_col: str, rank_col: str
) -> DataFrame:
    """Add each row's rank (with gaps) within `population_df`, by `count_col` descending. Counts must be non-null.

    Only the histogram of the counts is sorted and broadcast. Counts that sum to n have at most about
    sqrt(2n) distinct values, so the histogram stays small even for very large tables.
    """
    preceding = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram_df = population_df.groupBy(count_col).agg(F.count("*").alias("_rows"))
    ranks_df = histogram_df.select(
        count_col,
        (F.coalesce(F.sum("_rows").over(preceding), F.lit(0)) + 1).alias(rank_col),
    )
    return df.join(F.broadcast(ranks_df), count_col)


def filter_top_ranks(
    df: DataFrame, keys: Sequence[str], order_by: Column, top_n: int, rank_col: str
) -> DataFrame:
    """Keep the `top_n` dense ranks of each group, including ties, and add the rank column.

    Spark applies the limit within each task first, so only the top-ranked rows of a large group are shuffled.
    """
    ranked_df = df.withColumn(
        rank_col, F.dense_rank().over(Window.partitionBy(*keys).orderBy(order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= top_n)


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, median_col: str
) -> DataFrame:
    """Compute each group's exact median, using the lower median for even counts. Keys and values must be non-null."""
    window = SlicedWindow(df.select(*keys, value_col), keys, [value_col])
    median_positions_df = df.groupBy(*keys).agg(
        F.expr("(count(*) + 1) div 2").alias("_position")
    )
    numbered_df = window.add(window.rows, _position=row_number())
    return numbered_df.join(median_positions_df, [*keys, "_position"]).select(
        *keys, F.col(value_col).alias(median_col)
    )
