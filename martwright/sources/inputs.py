"""Readers for landed input tables, stored in one directory as NAME.parquet files or folders."""

from pyspark.sql import DataFrame, SparkSession

from martwright.session import configure
from martwright.sources.files import HadoopFileSystem
from martwright.sources.schemas import (
    INPUT_SCHEMAS,
    require_columns,
    replace_varchar_with_string,
)

SUCCESS_MARKER = "_SUCCESS"
# Name patterns that Spark, Hadoop and copy tools use for in-progress writes.
IN_PROGRESS_PREFIXES = (
    "_temporary",
    ".spark-staging",
    ".hive-staging",
    ".distcp.tmp",
    "__magic",
)
IN_PROGRESS_SUFFIXES = ("._COPYING_", ".tmp", ".inprogress")


class InputNotReadyError(RuntimeError):
    """Raised when a job's input data is missing or incomplete."""


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def input_size(spark: SparkSession, data_dir: str, table_name: str) -> int:
    return HadoopFileSystem(spark, data_dir).size(input_path(data_dir, table_name))


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Apply the required session settings and read an input table with its declared schema."""
    configure(spark)
    path = input_path(data_dir, table_name)
    schema = replace_varchar_with_string(INPUT_SCHEMAS[table_name])
    df = spark.read.parquet(path)
    require_columns(df.schema, schema, path)
    return df if df.schema == schema else spark.read.schema(schema).parquet(path)


def stream_input(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    max_batch_bytes: int = 1 << 40,
) -> DataFrame:
    """Stream Parquet files recursively from `landing_dir` using the input table's declared schema.

    A backlog is processed in micro-batches of at most `max_batch_bytes`.
    """
    return (
        configure(spark)
        .readStream.schema(replace_varchar_with_string(INPUT_SCHEMAS[table_name]))
        .options(recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes)
        .parquet(landing_dir)
    )


def mark_landed(spark: SparkSession, folder: str) -> None:
    """Write a `_SUCCESS` marker to signal to downstream jobs that `folder` is complete."""
    HadoopFileSystem(spark, folder).write_text(f"{folder}/{SUCCESS_MARKER}")


def require_landed(spark: SparkSession, path: str) -> None:
    """Raise `InputNotReadyError` unless `path` is a single file or a folder with a `_SUCCESS` marker."""
    fs = HadoopFileSystem(spark, path)
    if not (fs.is_file(path) or fs.exists(f"{path}/{SUCCESS_MARKER}")):
        raise InputNotReadyError(f"{path} has not landed")


def require_input(spark: SparkSession, data_dir: str, table_name: str) -> None:
    """Raise `InputNotReadyError` if an input table is missing or an in-progress write is detected.

    Many Parquet writers omit the `_SUCCESS` marker, so a folder with data files is accepted without one. Use
    `require_landed` when files arrive incrementally and only the marker indicates completion.
    """
    path = input_path(data_dir, table_name)
    fs = HadoopFileSystem(spark, data_dir)
    entries = fs.names(path) if fs.exists(path) else []
    if any(
        entry.startswith(IN_PROGRESS_PREFIXES) or entry.endswith(IN_PROGRESS_SUFFIXES)
        for entry in entries
    ):
        raise InputNotReadyError(f"{path} is still being written")
    if all(entry.startswith(("_", ".")) for entry in entries):
        require_landed(spark, path)
