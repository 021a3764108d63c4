"""Parquet tables with atomic commits.

Spark cannot overwrite a Parquet folder that it is reading, and a failed overwrite leaves a partially written
table. So every write goes to a new load folder, and a small manifest lists the folders that make up the table:

    PATH/data/load=ID/[COLUMN=VALUE/]part-*.parquet
    PATH/current.json

Replacing the manifest commits the write. The previous snapshot stays readable until the next commit. A table
supports one writer at a time, which deletes only folders written by its own process; other superseded folders
are logged.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.session import clone_session
from martwright.sources.files import HadoopFileSystem
from martwright.sources.schemas import build_schema, require_columns
from martwright.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_PARTITIONS = 100_000
# Optional column that a layout can use to distribute identical rows across tasks. It is never written.
WRITE_BUCKET = "_lot"
# Only the V2 Parquet source can compute a count from file footers.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

CommitMarker = int | str | None

# Load folders created by this process, keyed by table path.
_own_loads: dict[str, set[str]] = defaultdict(set)


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table's folders and files. See `operators.layouts` for common layouts.

    partition: the partition column, if the table is partitioned.
    derive: expression that computes the partition column, if it is not already part of the data.
    arrange: repartitions and sorts the rows just before they are written.
    options: Parquet writer options.
    file_key: a column added by `arrange` that splits a partition into separate files by value.
    description: JSON metadata stored with the table, such as its bounds, for readers that have only its path.
    """

    partition: str | None = None
    derive: Column | None = None
    arrange: Callable[[DataFrame], DataFrame] | None = None
    options: Mapping[str, object] = field(default_factory=dict)
    file_key: str | None = None
    description: Mapping[str, object] = field(default_factory=dict)

    def with_partition(self, df: DataFrame) -> DataFrame:
        return df if self.derive is None else df.withColumn(self.partition, self.derive)

    def apply(self, df: DataFrame) -> DataFrame:
        df = self.with_partition(df)
        return (self.arrange(df) if self.arrange else df).drop(WRITE_BUCKET)


class Table:
    """A snapshot of a stored table as of when it was opened, plus the commits made through this instance.

    Reading requires only the path. A table that was never written is empty. Without a `schema`, it is inferred
    from the first write; without a `path`, the table is stored in a scratch folder. Each commit may record a
    commit marker (`mark`), such as a run timestamp or batch ID, that tells a restarted job where to resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        schema: StructType | None = None,
        layout: Layout | None = None,
    ):
        self.spark = spark
        self.path = path or create_scratch_folder(spark)
        self.schema = schema
        self.layout = layout or Layout()
        self.mark = None
        self._files, self._pointer = (
            HadoopFileSystem(spark, self.path),
            f"{self.path}/current.json",
        )
        self._folders: list[str] = []
        self._superseded: list[str] = []
        self._scan_schema: StructType | None = None
        if self._files.exists(self._pointer):
            manifest = json.loads(self._files.read_text(self._pointer))
            self._folders = manifest["folders"]
            self._superseded = manifest["superseded"]
            self.mark = manifest["mark"]
            self._scan_schema = StructType.fromJson(manifest["schema"])
            self.schema = build_schema(
                *(self._scan_schema[name] for name in manifest["columns"])
            )
            self.layout = layout or Layout(
                manifest["partition"], description=manifest["description"]
            )
            if (
                schema not in (None, self.schema)
                or self.layout.partition != manifest["partition"]
            ):
                raise ValueError(
                    f"{path} was written with another schema or partition column"
                )

    @property
    def is_empty(self) -> bool:
        """Whether the table has no data folders. Does not read any data."""
        return not self._folders

    @property
    def partitions(self) -> list[str]:
        """The partition value of each data folder. A partition that was appended to appears more than once."""
        return list(map(_parse_partition_value, self._folders))

    def loads_in(self, partitions: Collection) -> int:
        """Count the loads that have a folder in the given partitions."""
        return len(set(map(_parse_load_name, self._folders_of(partitions))))

    def create(self) -> "Table":
        """Commit the table's metadata if it is new, so that it can be read before its first load."""
        if self._scan_schema is None:
            self._scan_schema = build_schema(*self.scan().schema)
            self._publish([], None)
        return self

    def scan(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the partition column even if it is derived."""
        if folders := (
            self._folders if partitions is None else self._folders_of(partitions)
        ):
            reader = self.spark.read.schema(self._scan_schema).option(
                "basePath", self._data_path("")
            )
            return reader.parquet(*map(self._data_path, folders)).to(self._scan_schema)
        if self.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        schema = self._scan_schema or self.schema
        null_exprs = (
            f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in schema
        )
        return self.layout.with_partition(
            self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions (all by default), projected to the table schema."""
        return self.scan(partitions).to(self.schema)

    def folder_counts(self) -> DataFrame:
        """Return the partition and `row_count` of each folder of a partitioned table, reading only file footers."""
        row_count = F.count("*").alias("row_count")
        if self.is_empty:
            return self.scan().groupBy(self.layout.partition).agg(row_count)
        reader = clone_session(self.spark, AGGREGATE_PUSHDOWN_SETTINGS).read.schema(
            self._scan_schema
        )
        df = reader.option("basePath", self._data_path("")).parquet(
            *map(self._data_path, self._folders)
        )
        # Spark pushes the aggregate down only when grouping by every partition column.
        return df.groupBy("load", self.layout.partition).agg(row_count).drop("load")

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition values in `df`, or `[None]` for an unpartitioned table."""
        if self.layout.partition is None:
            return [None]
        values_df = self.layout.with_partition(df).select(
            F.col(self.layout.partition).cast("string")
        )
        # A local DataFrame is deduplicated on the driver instead, which saves a Spark job.
        if not df.isLocal():
            values_df = values_df.distinct().limit(MAX_PARTITIONS + 1)
        if len(distinct_rows := dict.fromkeys(values_df.collect())) > MAX_PARTITIONS:
            raise ValueError(
                f"{self.layout.partition} has too many values to give each a folder"
            )
        return [row[0] for row in distinct_rows]

    def partitions_where(self, condition: Column) -> list[str | None]:
        """Return the partitions that contain a row matching `condition`."""
        return (
            [] if self.is_empty else self.partitions_of(self.scan().filter(condition))
        )

    def replace(self, df: DataFrame, marker: CommitMarker = None) -> "Table":
        """Overwrite the table with `df`. Columns are matched by name and cast to the table's types."""
        return self._publish(self._write(df), marker)

    def replace_partitions(
        self, partitions: Collection, df: DataFrame, marker: CommitMarker = None
    ) -> "Table":
        """Truncate the given partitions, then append `df`, whose rows may belong to any partition."""
        replaced_folders = set(self._folders_of(partitions))
        retained_folders = [
            folder for folder in self._folders if folder not in replaced_folders
        ]
        return self._publish(retained_folders + self._write(df), marker)

    def append_once(self, df: DataFrame, marker: CommitMarker) -> "Table":
        """Append `df` idempotently, skipping the write if `marker` or a later one is already committed."""
        return (
            self
            if self.has_reached(marker)
            else self.replace_partitions((), df, marker)
        )

    def rebuild(
        self,
        write_fn: Callable[[str], StructType],
        columns: Collection[str],
        layout: Layout,
    ) -> "Table":
        """Replace the data and metadata. `write_fn` takes a new folder, writes to it and returns the schema."""
        load = self._new_load()
        self._scan_schema, self.layout = (
            build_schema(*write_fn(self._data_path(load))),
            layout,
        )
        self.schema = build_schema(*(self._scan_schema[name] for name in columns))
        return self._publish(self._folders_in(load), None)

    def release_previous(self) -> None:
        """Expire the previous snapshot now instead of at the next commit."""
        if self._superseded:
            self._publish(self._folders, None)

    def has_reached(self, marker: CommitMarker) -> bool:
        """Return whether `marker` or a later one is already committed."""
        return self.mark is not None and self.mark >= marker

    def size(self) -> int:
        """Return the size of the current snapshot's files in bytes."""
        return sum(
            self._files.size(self._data_path(folder)) for folder in self._folders
        )

    def _data_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _folders_of(self, partitions: Collection) -> list[str]:
        if self.layout.partition is None:
            return self._folders if partitions else []
        partition_values = {
            NULL_PARTITION if value in (None, "") else str(value)
            for value in partitions
        }
        return [
            folder
            for folder in self._folders
            if _parse_partition_value(folder) in partition_values
        ]

    def _folders_in(self, load: str) -> list[str]:
        if self.layout.partition is None:
            return [load]
        names = self._files.names(self._data_path(load))
        return [
            f"{load}/{name}"
            for name in names
            if name.startswith(f"{self.layout.partition}=")
        ]

    def _new_load(self) -> str:
        self._remove_unused_loads()
        _own_loads[self.path].add(load := f"load={uuid4()}")
        return load

    def _write(self, df: DataFrame) -> list[str]:
        layout = self.layout
        self.schema = self.schema or build_schema(*df.drop(WRITE_BUCKET).schema)
        require_columns(df.schema, self.schema, f"the rows for {self.path}")
        layout_columns = (
            {WRITE_BUCKET, layout.partition}
            .difference(self.schema.names)
            .intersection(df.columns)
        )
        output_df = layout.apply(
            df.to(
                build_schema(
                    *self.schema, *(df.schema[name] for name in layout_columns)
                )
            )
        )

        load = self._new_load()
        partition_columns = [
            name for name in (layout.partition, layout.file_key) if name
        ]
        output_df.write.options(**layout.options).parquet(
            self._data_path(load), partitionBy=partition_columns
        )
        self._scan_schema = build_schema(
            *(column for column in output_df.schema if column.name != layout.file_key)
        )
        return self._folders_in(load)

    def _publish(self, folders: list[str], marker: CommitMarker) -> "Table":
        manifest = {
            "schema": self._scan_schema.jsonValue(),
            "columns": self.schema.names,
            "partition": self.layout.partition,
            "description": self.layout.description,
            "mark": self.mark if marker is None else marker,
            "folders": folders,
            "superseded": sorted(set(self._folders).difference(folders)),
        }
        self._files.replace_text(self._pointer, json.dumps(manifest))
        expired_folders = self._superseded
        self._folders, self._superseded, self.mark = (
            folders,
            manifest["superseded"],
            manifest["mark"],
        )
        for folder in expired_folders:
            if _parse_load_name(folder) in _own_loads[self.path]:
                self._files.remove_folder(self._data_path(folder))
            else:
                logger.info(
                    "%s, written by an earlier run, is no longer in use",
                    self._data_path(folder),
                )
        return self

    def _remove_unused_loads(self) -> None:
        """Delete loads written by this process that were never committed or are fully superseded."""
        if not _own_loads[self.path]:
            return
        committed = Table(self.spark, self.path)
        for load in _own_loads[self.path].difference(
            map(_parse_load_name, committed._folders + committed._superseded)
        ):
            self._files.remove_folder(self._data_path(load))
            _own_loads[self.path].discard(load)


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _parse_load_name(folder: str) -> str:
    return folder.partition("/")[0]
