"""Small helpers for building column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to a value evaluated once per row. Spark would otherwise recompute it for each use in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def deterministic_uniform(*inputs: str | Column) -> Column:
    """Hash the inputs to a uniform value in [0, 1), so task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*inputs), 11) / float(1 << 53)


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add the named struct fields as columns, replacing any existing columns with the same names.

    The struct passes through `explode` so that a downstream filter on a field does not recompute it.
    """
    temp_column = get_unique_column_name(df, "fields")
    exploded_df = df.select("*", F.explode(F.array(struct)).alias(temp_column))
    return exploded_df.withColumns(
        {name: F.col(temp_column)[name] for name in names}
    ).drop(temp_column)
