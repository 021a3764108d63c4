"""System-versioned (SCD Type 2) tables. Each row is valid from `valid_from` (inclusive) to `valid_to` (exclusive)."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from martwright.functions.dates import END_OF_TIME, instant
from martwright.operators.layouts import with_salt
from martwright.operators.merge import MatchSpec
from martwright.operators.upserts import UpsertTable
from martwright.operators.windows import SlicedWindow, lag, lead
from martwright.sources.schemas import TIMESTAMP, build_schema
from martwright.sources.scratch import materialize
from martwright.sources.table import Table


def with_validity_period(*fields: StructField) -> StructType:
    """Build a schema from the given fields plus `valid_from` and `valid_to`."""
    return build_schema(*fields, valid_from=TIMESTAMP, valid_to=TIMESTAMP)


def is_open() -> Column:
    return F.col("valid_to") == instant(END_OF_TIME)


def as_of(history_df: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return a snapshot at each timestamp, identified by `as_of_ts`, in a single scan of the history."""
    overlaps_range = (F.col("valid_from") <= instant(max(timestamps))) & (
        F.col("valid_to") > instant(min(timestamps))
    )
    return (
        history_df.filter(overlaps_range)
        .select(F.explode(F.array(*map(instant, timestamps))).alias("as_of_ts"), "*")
        .filter("valid_from <= as_of_ts AND as_of_ts < valid_to")
        .drop("valid_from", "valid_to")
    )


def reload_keyless_history(history: Table, df: DataFrame, load_ts: datetime) -> None:
    """Close all open versions and insert `df`, which has no validity columns, as the new open versions.

    Loads must arrive in chronological order. Rerunning the latest load is a no-op.
    """
    if history.mark == load_ts.isoformat():
        return
    if history.has_reached(load_ts.isoformat()):
        raise ValueError(
            f"{history.path} already holds the later load of {history.mark}"
        )
    open_df = df.withColumns(
        {"valid_from": instant(load_ts), "valid_to": instant(END_OF_TIME)}
    )
    partitions = history.partitions_where(is_open())
    closed_df = history.read(partitions).withColumn(
        "valid_to", F.when(is_open(), instant(load_ts)).otherwise(F.col("valid_to"))
    )
    history.replace_partitions(
        partitions,
        with_salt(closed_df).unionByName(with_salt(open_df)),
        load_ts.isoformat(),
    )


def get_value_changes(
    window: SlicedWindow, time: str, value: str, before: str
) -> DataFrame:
    """Return rows where `value` changes, with the previous value in `before`. Only the last row per timestamp is used."""
    next_time_df = window.add(window.rows, _next_time=lead(time))
    deduplicated_df = next_time_df.filter(
        ~F.col("_next_time").eqNullSafe(F.col(time))
    ).drop("_next_time")
    return window.add(deduplicated_df, **{before: lag(value)}).filter(
        ~F.col(value).eqNullSafe(F.col(before))
    )


@dataclass(frozen=True)
class ChangeLog:
    """Column mapping for a change data capture (CDC) log, with methods to merge it into a history table.

    key: column that identifies the changed entity.
    time: change timestamp column.
    sequence: numeric tiebreaker for changes with the same timestamp; only the last one is applied.
    values: columns holding the full state after the change.
    is_delete: SQL predicate that identifies deletes.

    Duplicate and no-op changes do not create new versions.
    """

    key: str
    time: str
    sequence: str
    values: Sequence[str]
    is_delete: str

    def merge_next(self, history: UpsertTable, batch_df: DataFrame) -> None:
        """Merge the next in-order batch of changes. Merging the latest batch again is idempotent.

        The history is keyed by the log's key and `valid_from`. Only versions that had not ended before their
        key's first change in the batch are rebuilt and written.
        """
        if history.stored.is_empty:
            history.replace(self._periods(self._states(batch_df)))
            return
        affected_df = materialize(
            self._since_first_change(batch_df, "valid_to").matching(history.read())
        )
        states_df = self._states(batch_df).unionByName(
            self._edges(affected_df), allowMissingColumns=True
        )
        history.upsert(self._periods(states_df), removed=affected_df)

    def merge_late(
        self, history: UpsertTable, batch_df: DataFrame, log_df: DataFrame
    ) -> None:
        """Merge possibly late-arriving changes by replaying each key's log from its first change in the batch.

        `log_df` must contain all changes so far, including the batch. The history alone is not enough: a
        no-op change can take effect once a late change is inserted before it.
        """
        if not history.stored.is_empty:
            batch_df = materialize(
                self._since_first_change(batch_df, self.time).matching(log_df)
            )
        self.merge_next(history, batch_df)

    def _since_first_change(self, batch_df: DataFrame, time: str) -> MatchSpec:
        """Match rows whose `time` is at or after their key's first change in the batch."""
        first_changes_df = batch_df.groupBy(F.col(self.key).alias("_batch_key")).agg(
            F.min(self.time).alias("_since")
        )
        # The batch-wide lower bound is logically redundant, but lets the scan skip older files.
        min_ts = batch_df.agg(F.min(self.time)).first()[0] or END_OF_TIME
        bounds = [F.col(time) >= F.col("_since"), F.col(time) >= instant(min_ts)]
        return MatchSpec(
            first_changes_df, [F.col(self.key) == F.col("_batch_key"), *bounds]
        )

    def _edges(self, versions_df: DataFrame) -> DataFrame:
        """Convert stored versions back to change events. Logged changes with the same timestamp take precedence."""
        open_event = F.struct(
            F.col("valid_from").alias("_at"), F.lit(-1).alias("_rank"), self._state()
        )
        close_event = F.struct(
            F.col("valid_to").alias("_at"),
            F.lit(-2).alias("_rank"),
            F.lit(None).alias("_state"),
        )
        events = F.when(is_open(), F.array(open_event)).otherwise(
            F.array(open_event, close_event)
        )
        return versions_df.select(self.key, F.inline(events))

    def _state(self) -> Column:
        return F.struct(*self.values).alias("_state")

    def _states(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.select(
            self.key,
            F.col(self.time).alias("_at"),
            F.lit(0).alias("_rank"),
            F.col(self.sequence).alias("_sequence"),
            F.when(~F.expr(self.is_delete), self._state()).alias("_state"),
        )

    def _periods(self, states_df: DataFrame) -> DataFrame:
        window = SlicedWindow(states_df, [self.key], ["_at", "_rank", "_sequence"])
        return (
            window.add(
                get_value_changes(window, "_at", "_state", "_before"),
                _until=lead("_at"),
            )
            .filter("_state IS NOT NULL")
            .select(
                self.key,
                "_state.*",
                F.col("_at").alias("valid_from"),
                F.coalesce("_until", instant(END_OF_TIME)).alias("valid_to"),
            )
        )
