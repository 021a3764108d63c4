"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.jobs import get_sql_statement
from martwright.sources.schemas import INPUT_SCHEMAS, replace_varchar_with_string

at = datetime.fromisoformat


def frame(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def write_rows(path, table_name, rows):
    """Write dict rows to Parquet using the named input table's schema. Missing columns are set to null."""
    schema = to_arrow_schema(replace_varchar_with_string(INPUT_SCHEMAS[table_name]))
    assert all(row.keys() <= set(schema.names) for row in rows)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_inputs(data_dir, **tables):
    """Write all input tables to a directory and return its path. Unspecified tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_rows(f"{data_dir}/{name}.parquet", name, tables.pop(name, []))
    assert not tables
    return str(data_dir)


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def column(rows, col):
    return [row[0] for row in rows.select(col).collect()]


def connect_duckdb(data_dir, **dataframes):
    """Open a DuckDB connection with a view for each input table and each given DataFrame."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection


def assert_same_rows(connection, actual, expected):
    """Assert that two SQL queries return the same columns, types and rows, ignoring row order."""
    actual = connection.sql(actual)
    expected = connection.sql(expected)
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    assert to_multiset(actual.fetchall()) == to_multiset(expected.fetchall())


def assert_matches_sql(job, result_df, data_dir):
    assert_same_rows(
        connect_duckdb(data_dir, result=result_df),
        "FROM result",
        get_sql_statement(job),
    )


def final_plan(rows):
    """Execute a DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_scan_metric(rows, metric_name):
    """Execute a DataFrame and sum a metric across its scan nodes. The plan must not contain shuffles."""
    rows.collect()
    scans = rows._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply(metric_name).value()
        for index in range(scans.size())
    )


def list_data_files(rows):
    """Return the sorted local paths of a DataFrame's input files."""
    return sorted(Path(unquote(urlparse(uri).path)) for uri in rows.inputFiles())


def count_rows_per_file(directory):
    """Return the row count of each Parquet part file under a directory, including files no table references."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    }
