"""Full-refresh tables registered in the Spark catalog."""

from collections.abc import Callable, Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.sources.files import HadoopFileSystem
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.table import WRITE_BUCKET, Layout, Table

BUILD_PROPERTY = "martwright.build"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Database:
    """A database in the session catalog whose tables are stored at `folder`/NAME.

    Each build writes an external table to a new folder. On completion, the stored table's pointer and the view
    of the same name are each swapped atomically, so readers never see a missing or partially built table. Sessions
    without this catalog can read it with `Table(spark, path)`. `folder` defaults to scratch space, and the default
    `name` is derived from the folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, name: str | None = None
    ):
        self.spark = spark
        folder = folder or create_scratch_folder(spark)
        self.folder = HadoopFileSystem(spark, folder).absolute(folder)
        self.name = (
            name or f"martwright_{sha256(self.folder.encode()).hexdigest()[:12]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_quote_sql_string(self.folder)}"
        )

    def qualified(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def replace_as(self, table: str, df: DataFrame, layout: Layout) -> None:
        """Create or replace a table with the schema and data of `df` (CTAS)."""

        def create_table(name: str, location: str) -> None:
            writer = layout.apply(df).write.options(path=location, **layout.options)
            writer.saveAsTable(name, format="parquet", partitionBy=layout.partition)

        self._rebuild(table, create_table, df.drop(WRITE_BUCKET).columns, layout)

    def replace_bucketed(
        self, table: str, df: DataFrame, key: str, num_buckets: int
    ) -> None:
        """Create or replace a hash-bucketed table. Identically bucketed tables join on `key` without a shuffle."""

        def create_table(name: str, location: str) -> None:
            df.write.bucketBy(num_buckets, key).saveAsTable(
                name, format="parquet", path=location
            )

        self._rebuild(table, create_table, df.columns, Layout())

    def create_and_load(
        self,
        table: str,
        schema: StructType,
        df: DataFrame,
        layout: Layout | None = None,
    ) -> None:
        """Create an empty table with `schema` and insert `df` by column position.

        Spark enforces the schema: an over-length string or a numeric overflow fails the load.
        """
        layout = layout or Layout()
        output_df = layout.apply(df.toDF(*schema.names, *df.columns[len(schema) :]))
        column_types = {
            field.name: field.dataType.simpleString()
            for field in (*output_df.schema, *schema)
        }
        columns_sql = ", ".join(
            f"`{name}` {data_type}" for name, data_type in column_types.items()
        )
        partition_sql = (
            f"PARTITIONED BY (`{layout.partition}`)" if layout.partition else ""
        )

        def create_table(name: str, location: str) -> None:
            options = {**layout.options, "path": location}
            options_sql = ", ".join(
                f"{_quote_sql_string(key)} = {_quote_sql_string(str(value))}"
                for key, value in options.items()
            )
            self.spark.sql(
                f"CREATE TABLE {name} ({columns_sql}) USING parquet OPTIONS ({options_sql}) {partition_sql}"
            )
            # Match the table's column order, since Spark moves the partition column to the end.
            output_df.select(*self.spark.table(name).columns).write.insertInto(name)

        self._rebuild(table, create_table, schema.names, layout)

    def _stored(self, table: str) -> Table:
        return Table(self.spark, f"{self.folder}/{table}")

    def _rebuild(
        self,
        table: str,
        create_table: Callable[[str, str], None],
        columns: Sequence[str],
        layout: Layout,
    ) -> None:
        view = self.qualified(table)
        build_name = self.qualified(f"{table}_{uuid4().hex}")
        previous_build = self._current_build(view)

        def write_build(location: str) -> StructType:
            create_table(build_name, location)
            return self.spark.table(build_name).schema

        # Dropping an external table removes only its catalog entry, not its data files.
        try:
            self._stored(table).rebuild(write_build, columns, layout)
        except BaseException:
            self.spark.sql(f"DROP TABLE IF EXISTS {build_name}")
            raise
        properties_sql = (
            f"TBLPROPERTIES ('{BUILD_PROPERTY}' = {_quote_sql_string(build_name)})"
        )
        query = f"SELECT * FROM {build_name}"
        if previous_build is None:
            self.spark.sql(f"CREATE VIEW {view} {properties_sql} AS {query}")
        else:
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
            self.spark.sql(f"ALTER VIEW {view} SET {properties_sql}")
            self.spark.sql(f"DROP TABLE IF EXISTS {previous_build}")

    def _current_build(self, view: str) -> str | None:
        if not self.spark.catalog.tableExists(view):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {view}").collect())
        if BUILD_PROPERTY not in properties:
            raise ValueError(f"{view} exists and was not built by this library")
        return properties[BUILD_PROPERTY]
