"""Jobs that load and profile the five base tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs import job
from martwright.operators.conform import find_overlength_columns
from martwright.operators.layouts import compacted
from martwright.operators.profile import compute_column_statistics
from martwright.operators.reshape import union_with_source
from martwright.session import run_concurrently
from martwright.sources.catalog import Database
from martwright.sources.inputs import read_input
from martwright.sources.schemas import BASE_TABLE_SCHEMAS
from martwright.sources.table import Table


@job
def base_tables_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the five base tables in the catalog and load them from the landing files.

    Rows with a value that exceeds its declared length go to NAME_rejected, along with the offending column names.
    Returns the number of rows read, loaded and rejected per table.
    """
    input_dfs = {name: read_input(spark, data_dir, name) for name in BASE_TABLE_SCHEMAS}
    catalog = Database(spark, target, database)

    def load_table(name: str) -> DataFrame:
        overlength_columns = find_overlength_columns(BASE_TABLE_SCHEMAS[name])
        catalog.create_and_load(
            name,
            BASE_TABLE_SCHEMAS[name],
            input_dfs[name].filter(overlength_columns == ""),
        )
        rejected_df = (
            input_dfs[name]
            .filter(overlength_columns != "")
            .withColumn("offending_columns", overlength_columns)
        )
        catalog.replace_as(f"{name}_rejected", rejected_df, compacted())
        dfs_by_metric = {
            "rows_read": input_dfs[name],
            "rows_loaded": catalog.read(name),
            "rows_rejected": catalog.read(f"{name}_rejected"),
        }
        tagged_df = union_with_source(
            {metric: df.select() for metric, df in dfs_by_metric.items()}, "counts_as"
        )
        return tagged_df.agg(
            *(
                F.count_if(F.col("counts_as") == metric).alias(metric)
                for metric in dfs_by_metric
            )
        )

    return union_with_source(
        dict(
            zip(
                input_dfs,
                run_concurrently(
                    spark, [partial(load_table, name) for name in input_dfs]
                ),
            )
        ),
        "table_name",
    )


@job
def table_statistics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute and store column statistics for the base tables, for sizing joins and detecting bad values.

    Counts are exact. The minimum and maximum are computed in the column's native type and then cast to string.
    """
    statistics = {
        name: compute_column_statistics(read_input(spark, data_dir, name))
        for name in BASE_TABLE_SCHEMAS
    }
    return (
        Table(spark, target).replace(union_with_source(statistics, "table_name")).read()
    )
