"""Helpers for unioning tables and unpivoting a single aggregation into report rows."""

from collections.abc import Hashable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_with_source(
    tables: Mapping[Hashable, DataFrame], source_col: str
) -> DataFrame:
    """Union the tables by column name, prepending a column that identifies each row's source table."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()),
    )


def union_inherited_tables(
    tables: Mapping[str, DataFrame], source_col: str = "source_table"
) -> DataFrame:
    """Union a parent table (the first entry) with any number of child tables, using the parent's schema.

    A child may have extra columns. Raises ValueError if it lacks a parent column or has a different type for one.
    """
    parent_df = next(iter(tables.values()))
    for name, child_df in tables.items():
        if mismatched_cols := [
            column
            for column, dtype in parent_df.dtypes
            if (column, dtype) not in child_df.dtypes
        ]:
            raise ValueError(
                f"{name} does not inherit the columns {', '.join(mismatched_cols)}"
            )
    projected_tables = {
        name: df.select(*parent_df.columns) for name, df in tables.items()
    }
    return union_with_source(projected_tables, source_col).select(
        *parent_df.columns, source_col
    )


def report(df: DataFrame, row_specs: Iterable[Mapping[str, Column | str]]) -> DataFrame:
    """Build one report row per spec, where each spec maps column names to constants or aggregates over all of `df`.

    All rows are computed in a single pass and are returned even if `df` is empty.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.agg(F.array(*structs).alias("_lines")).select(F.inline("_lines"))
