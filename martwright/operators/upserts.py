"""Merge-on-read tables, where an upsert writes only the incoming batch.

Late-arriving changes can affect rows of any age, so rewriting the affected partitions quickly becomes a full table
rewrite. Instead, each batch is appended with a batch number, and reads filter out rows superseded by a later batch.
Accumulated batches are periodically compacted into the table's period partitions.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from martwright.operators.layouts import partitioned_by_period
from martwright.operators.merge import (
    MatchSpec,
    build_key_match,
    get_latest_records,
    build_key_conditions,
)
from martwright.operators.ranges import PeriodPartitioning, get_partitioning
from martwright.sources.schemas import build_schema
from martwright.sources.table import Layout, CommitMarker, Table

# Partitions that hold batches until they are compacted.
DELTA_PARTITIONS = RECENT, REMOVED = "recent", "removed"
BATCH, IS_REMOVAL = "batch_no", "is_removal"
BATCHES_PER_FOLD = 32


@dataclass(frozen=True)
class UpsertKey:
    """The merge key for upserts. Rows in a batch replace all earlier rows that match on `columns`.

    Nulls never match, as in SQL, unless `null_safe` is set. If `precedence` is given, each key instead keeps the
    single row that sorts highest by those columns, regardless of batch order.

    A writer that looks up the rows a batch replaces can set `explicit_removals`, and must then pass them all as
    `removed`. Their keys are stored separately as tombstones, so reads avoid a second scan of the batches.
    """

    columns: Sequence[str]
    null_safe: bool = False
    precedence: Sequence[str] = ()
    explicit_removals: bool = False


class UpsertTable:
    """A stored table, partitioned by calendar period, that supports atomic upserts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        schema: StructType,
        key: UpsertKey,
        partitioning: PeriodPartitioning,
    ):
        self.spark = spark
        self.schema = schema
        self.key = key
        layout = (
            _build_tombstone_layout(partitioning)
            if key.explicit_removals
            else partitioned_by_period(partitioning)
        )
        partition_expr = F.when(F.col(BATCH) > 0, RECENT).otherwise(
            layout.derive.cast("string")
        )
        layout = replace(
            layout,
            derive=partition_expr,
            description={**layout.description, "key": asdict(key)},
        )
        self.stored = Table(
            spark,
            path,
            build_schema(*schema, **{BATCH: IntegerType(), IS_REMOVAL: BooleanType()}),
            layout,
        )

    @property
    def layout(self) -> Layout:
        return self.stored.layout

    @property
    def partitions(self) -> list[str]:
        return self.stored.partitions

    def read(self, periods: Collection | None = None) -> DataFrame:
        """Read the current rows of the given periods (default: all). Uncompacted rows are included regardless of period."""
        return self._current(
            self.stored.read(None if periods is None else [*periods, RECENT])
        )

    def replace(
        self, df: DataFrame, commit_marker: CommitMarker = None
    ) -> "UpsertTable":
        """Overwrite the table with `df`."""
        self.stored.replace(self._numbered(self._reduced(df), 0), commit_marker)
        return self

    def upsert(
        self,
        batch_df: DataFrame,
        commit_marker: CommitMarker = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Delete rows whose key appears in `batch_df` or `removed`, then insert the batch, including duplicates."""
        if self.stored.is_empty:
            self.replace(batch_df, commit_marker)
            return
        batch_no = self.stored.loads_in(DELTA_PARTITIONS) + 1
        changes_df = self._numbered(self._reduced(batch_df), batch_no)
        if removed is None and self.key.explicit_removals:
            removed = batch_df
        if removed is not None:
            tombstones_df = self._numbered(
                removed.select(*self.key.columns), batch_no, is_removal=True
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.stored.replace_partitions((), changes_df, commit_marker)
        if batch_no >= BATCHES_PER_FOLD:
            self.fold()

    def fold(self) -> Table:
        """Compact pending batches into their period partitions. Only partitions with superseded rows are rewritten."""
        if self.stored.loads_in(DELTA_PARTITIONS):
            key_match = build_key_match(
                self.stored.read(DELTA_PARTITIONS), self.key.columns, self.key.null_safe
            )
            affected_partitions = [
                *key_match.partitions(self.stored),
                *DELTA_PARTITIONS,
            ]
            self.stored.replace_partitions(
                affected_partitions, self._numbered(self.read(affected_partitions), 0)
            )
        return self.stored

    def _current(self, df: DataFrame) -> DataFrame:
        if not self.stored.loads_in(DELTA_PARTITIONS):
            return df.drop(BATCH, IS_REMOVAL)
        if self.key.precedence:
            return self._reduced(df.drop(BATCH, IS_REMOVAL))
        keys, conditions = build_key_conditions(self.key.columns, self.key.null_safe)
        changes_df = self.stored.read(DELTA_PARTITIONS)
        if self.key.explicit_removals:
            # Parquet statistics let the scan skip files that contain no tombstones.
            changes_df = changes_df.filter(F.col(IS_REMOVAL))
        latest_batch_df = changes_df.groupBy(*keys).agg(F.max(BATCH).alias("_latest"))
        current_df = MatchSpec(
            latest_batch_df, [*conditions, F.col(BATCH) < F.col("_latest")]
        ).others(df)
        return current_df.filter(~F.col(IS_REMOVAL)).drop(BATCH, IS_REMOVAL)

    def _reduced(self, df: DataFrame) -> DataFrame:
        return (
            get_latest_records(df, self.key.columns, self.key.precedence)
            if self.key.precedence
            else df
        )

    @staticmethod
    def _numbered(df: DataFrame, batch_no: int, is_removal: bool = False) -> DataFrame:
        return df.withColumns({BATCH: F.lit(batch_no), IS_REMOVAL: F.lit(is_removal)})


def open_table(spark: SparkSession, path: str) -> Table | UpsertTable:
    """Open the table at `path` as a `Table` or an `UpsertTable`, depending on its stored metadata."""
    table = Table(spark, path)
    if "key" not in table.layout.description:
        return table
    schema = build_schema(
        *(field for field in table.schema if field.name not in (BATCH, IS_REMOVAL))
    )
    return UpsertTable(
        spark,
        path,
        schema,
        UpsertKey(**table.layout.description["key"]),
        get_partitioning(table),
    )


def _build_tombstone_layout(partitioning: PeriodPartitioning) -> Layout:
    """Partition tombstones separately, but only after the shuffle: they compress so well they would overload a task."""
    layout = partitioned_by_period(partitioning)
    partition_expr = F.when(F.col(IS_REMOVAL), REMOVED).otherwise(
        F.col(layout.partition)
    )

    def partition_and_sort(df: DataFrame) -> DataFrame:
        partitioned_df = layout.arrange(df).withColumn(layout.partition, partition_expr)
        return partitioned_df.sortWithinPartitions(
            layout.partition, partitioning.column
        )

    return replace(layout, arrange=partition_and_sort)
