"""Jobs that ingest orders exported as text from another warehouse and reconcile them with the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from martwright.jobs import job
from martwright.operators.conform import (
    count_conversion_outcomes,
    convert_rows,
    faulty_columns,
)
from martwright.operators.layouts import compacted
from martwright.operators.reconcile import compare_by_key, find_row_differences
from martwright.session import run_concurrently
from martwright.sources.inputs import read_input
from martwright.sources.schemas import (
    BASE_TABLE_SCHEMAS,
    build_schema,
    replace_varchar_with_string,
)
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.table import Table

TYPED_ORDERS_SCHEMA = build_schema(
    *BASE_TABLE_SCHEMAS["raw_orders"], is_gift=BooleanType()
)


class ConversionError(ValueError):
    """Raised when a strict load encounters a value that does not fit its declared type."""


@job
def migrated_orders_load(
    spark: SparkSession, data_dir: str, strict: bool = False, target: str | None = None
) -> DataFrame:
    """Load another warehouse's text export into a typed table, quarantining rows that cannot be cast without loss.

    The quarantine table keeps the original text. With `strict`, any invalid value fails the load before it writes.
    Returns all rows, cast on a best-effort basis, with the names of their invalid columns.
    """
    checked_df = read_input(spark, data_dir, "migrated_orders").withColumn(
        "faulty_columns", faulty_columns(TYPED_ORDERS_SCHEMA)
    )
    valid_df = checked_df.filter("faulty_columns = ''")
    invalid_df = checked_df.filter("faulty_columns <> ''")
    if strict and (invalid_row := invalid_df.first()):
        raise ConversionError(
            f"order {invalid_row.order_id} has faults in {invalid_row.faulty_columns}"
        )

    target = target or create_scratch_folder(spark)
    orders_table = Table(
        spark, f"{target}/orders", replace_varchar_with_string(TYPED_ORDERS_SCHEMA)
    )
    quarantine_table = Table(spark, f"{target}/quarantine", layout=compacted())
    run_concurrently(
        spark,
        [
            lambda: orders_table.replace(convert_rows(valid_df, TYPED_ORDERS_SCHEMA)),
            lambda: quarantine_table.replace(invalid_df),
        ],
    )
    quarantined_df = convert_rows(quarantine_table.read(), TYPED_ORDERS_SCHEMA)
    return (
        orders_table.read()
        .withColumn("faulty_columns", F.lit(""))
        .unionByName(quarantined_df)
    )


@job
def migrated_orders_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversion outcomes per column to preview the data loss from loading the export."""
    return count_conversion_outcomes(
        read_input(spark, data_dir, "migrated_orders"), TYPED_ORDERS_SCHEMA
    )


@job
def orders_reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct row whose count differs between the source and migrated tables.

    An empty result means the tables are equal. Comparisons are null-safe, and strings must match exactly.
    """
    return find_row_differences(*_read_source_and_copy(spark, data_dir))


@job
def orders_reconcile_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the migration by order ID, classifying each as missing, extra, repeated, equal or changed.

    For a changed order, `changed_columns` lists the affected columns in alphabetical order.
    """
    return compare_by_key(*_read_source_and_copy(spark, data_dir), "order_id")


def _read_source_and_copy(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read both tables with the source's types. Strings keep their full length so truncation shows as a difference."""
    source_df = read_input(spark, data_dir, "raw_orders")
    cast_schema = build_schema(
        TYPED_ORDERS_SCHEMA["order_date"], TYPED_ORDERS_SCHEMA["total_amount"]
    )
    return source_df, convert_rows(
        read_input(spark, data_dir, "migrated_orders"), cast_schema
    ).select(*source_df.columns)
