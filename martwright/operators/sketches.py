"""Approximate distinct counts over any date range from small, mergeable daily HyperLogLog sketches."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** 15 registers take at most 32 KB and have a standard error of 0.6%.
HLL_LG_CONFIG_K = 15


def build_daily_sketches(df: DataFrame, date_col: str, column: str) -> DataFrame:
    """Compute each day's exact `row_count` and HyperLogLog `sketch` over the non-null values of `column`."""
    # Hash the values first, because the sketch would otherwise skip empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(column), HLL_LG_CONFIG_K)
    return (
        df.dropna(subset=[date_col, column])
        .groupBy(date_col)
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_distinct_between(
    sketches_df: DataFrame, date_col: str, start: date, end: date
) -> int:
    """Estimate the number of distinct values between `start` and `end`, both inclusive."""
    return (
        sketches_df.filter(F.col(date_col).between(start, end))
        .agg(_estimate_cardinality(F.col("sketch")))
        .first()[0]
    )


def estimate_rolling_distinct(
    sketches_df: DataFrame, date_col: str, windows: Mapping[str, int]
) -> DataFrame:
    """For each day with a sketch, return its `row_count` and a distinct estimate per trailing window, sized in days."""
    age = F.col("_age")
    estimates = (
        _estimate_cardinality(F.when(age < days, F.col("sketch"))).alias(name)
        for name, days in windows.items()
    )
    return (
        sketches_df.withColumn(
            "_age", F.explode(F.sequence(F.lit(0), F.lit(max(windows.values()) - 1)))
        )
        .groupBy(F.date_add(date_col, age).alias(date_col))
        .agg(F.sum(F.when(age == 0, F.col("row_count"))).alias("row_count"), *estimates)
        .dropna(subset="row_count")
    )


def _estimate_cardinality(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, True))
