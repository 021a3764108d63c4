"""Reconciliation of tables that have no reliable keys.

Tables are unioned and aggregated rather than joined. This needs one shuffle, gives null-safe equality,
and lets partial aggregation reduce duplicates of a hot row or key to a count before the shuffle.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.aggregates import total
from martwright.functions.labels import first_matching_label, concat_matching_names
from martwright.operators.reshape import union_with_source


def occurrences(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct rows across all tables, with one occurrence count column per table."""
    union_df = union_with_source(dict(enumerate(tables.values())), "_table")
    counts = (
        F.count_if(F.col("_table") == index).alias(name)
        for index, name in enumerate(tables)
    )
    return union_df.groupBy(*union_df.columns[1:]).agg(*counts)


def find_row_differences(source_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose `source_rows` and `copy_rows` counts differ. Empty if the tables are equal."""
    return occurrences({"source_rows": source_df, "copy_rows": copy_df}).filter(
        "source_rows <> copy_rows"
    )


def compare_by_key(source_df: DataFrame, copy_df: DataFrame, key: str) -> DataFrame:
    """Label each non-null key as missing, extra, repeated, equal or changed in the copy, and list changed columns."""
    value_cols = sorted(name for name in source_df.columns if name != key)
    in_copy = F.col("_in_copy")
    comparison_df = (
        union_with_source({False: source_df, True: copy_df}, "_in_copy")
        .dropna(subset=key)
        .groupBy(key)
        .agg(
            F.count_if(~in_copy).alias("source_rows"),
            F.count_if(in_copy).alias("copy_rows"),
            F.first(F.when(~in_copy, F.struct(*value_cols)), ignorenulls=True).alias(
                "_source"
            ),
            F.first(F.when(in_copy, F.struct(*value_cols)), ignorenulls=True).alias(
                "_copy"
            ),
        )
    )
    status = first_matching_label(
        [
            ("missing", F.col("copy_rows") == 0),
            ("extra", F.col("source_rows") == 0),
            ("repeated", F.greatest("source_rows", "copy_rows") > 1),
            ("equal", F.col("_source") == F.col("_copy")),
        ],
        "changed",
    )
    changed_cols = concat_matching_names(
        (c, ~F.col("_source")[c].eqNullSafe(F.col("_copy")[c])) for c in value_cols
    )
    return (
        comparison_df.withColumn("verdict", status)
        .withColumn(
            "changed_columns", F.when(F.col("verdict") == "changed", changed_cols)
        )
        .drop("_source", "_copy")
    )


def profile_join_cardinality(
    child_keys_df: DataFrame, parent_keys_df: DataFrame
) -> DataFrame:
    """Count the child rows that a join on all given columns would drop or fan out, without running the join."""
    child_count = F.col("_children")
    parent_count = F.col("_parents")
    has_join_key = reduce(
        and_, (F.col(name).isNotNull() for name in child_keys_df.columns)
    )
    return occurrences(
        {"_children": child_keys_df, "_parents": parent_keys_df.dropna()}
    ).agg(
        total(child_count).alias("child_rows"),
        total(F.when(~has_join_key, child_count)).alias("null_key_rows"),
        total(F.when(has_join_key & (parent_count == 0), child_count)).alias(
            "orphan_rows"
        ),
        total(F.when(parent_count > 1, child_count)).alias("multiplied_rows"),
        total(child_count * parent_count).alias("matched_pairs"),
    )
