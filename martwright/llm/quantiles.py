"""Mergeable quantile sketches stored as DataFrame rows, based on DDSketch (Masson, Rim and Lee, 2019).

A sketch counts non-negative values in buckets that grow geometrically. Merging sums the bucket counts, so results
are independent of partitioning, and sketches from multiple corpora can be stored and merged.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Quantile error is at most this fraction of the value plus RESOLUTION. Values up to 10^12 need 1,800 buckets.
RELATIVE_ERROR = 0.01
RESOLUTION = 0.001
_BUCKET_WIDTH = 2 * math.log1p(RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build a sketch of `value_column` per group as (keys, bucket, n). Counts are pre-aggregated before the shuffle."""
    bucket = F.rint(F.log1p(F.col(value_column) / RESOLUTION) / _BUCKET_WIDTH).cast(
        "int"
    )
    return (
        df.dropna(subset=value_column)
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Merge sketches by `keys` and return the keys, n and one quantile estimate column per named level."""
    group_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("n").over(group_window.orderBy("bucket")) / F.sum(
        "n"
    ).over(group_window)
    cdf = merge(sketches, keys).withColumn("share", cumulative_fraction)
    bucket_midpoint = F.expm1(F.col("bucket") * _BUCKET_WIDTH) * RESOLUTION
    estimates = (
        F.min(F.when(F.col("share") >= level, bucket_midpoint)).alias(name)
        for name, level in levels.items()
    )
    return cdf.groupBy(*keys).agg(F.sum("n").alias("n"), *estimates)
