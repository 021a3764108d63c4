"""Sessionization of user events by inactivity gap.

A session ends when consecutive timestamps, truncated to the minute, differ by more than the gap. With the
default 30 minutes, 10:00:00 and 10:30:59 share a session, while 10:00:59 and 10:31:00 do not.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import to_epoch_minutes
from martwright.operators.windows import (
    SlicedWindow,
    lag,
    nulls_last,
    row_number,
    running_sum,
)

SESSION_GAP_MINUTES = 30
START, END = "session_start_ts", "session_end_ts"


class Measure(NamedTuple):
    """An aggregate over events, paired with the aggregate that merges its results across partial sessions."""

    of_events: Column
    of_parts: Callable[[str], Column]


def _is_session_start(
    minute: Column, previous_minute: Column, gap_minutes: int
) -> Column:
    return F.coalesce(minute - previous_minute > gap_minutes, F.lit(True)).cast("int")


def sessionize_events(
    events: DataFrame,
    user: str,
    time: str,
    tiebreakers: Sequence[str] = (),
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Add `rn`, `is_new_session` and `session_seq` to each event, dropping events with a null timestamp."""
    window = SlicedWindow(
        events.dropna(subset=time), [user], [time, *nulls_last(*tiebreakers)]
    )
    minute = to_epoch_minutes(time)
    numbered_df = window.add(window.rows, rn=row_number(), _previous_minute=lag(minute))
    flagged_df = numbered_df.withColumn(
        "is_new_session",
        _is_session_start(minute, F.col("_previous_minute"), gap_minutes),
    )
    sessionized_df = window.add(flagged_df, session_seq=running_sum("is_new_session"))
    return sessionized_df.select(*events.columns, "rn", "is_new_session", "session_seq")


def session_parts(
    events: DataFrame,
    user: str,
    time: str,
    measures: Mapping[str, Measure],
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Aggregate each user's events into partial sessions, using time buckets too short to contain a session gap.

    A plain groupBy allows partial aggregation before the shuffle. It returns at most one row per user
    and bucket (47 a day with the default gap), regardless of how many events the user has.
    """
    time_bucket = F.floor(to_epoch_minutes(time) / (gap_minutes + 1))
    return (
        events.dropna(subset=time)
        .groupBy(user, time_bucket.alias("_block"))
        .agg(
            F.min(time).alias(START),
            F.max(time).alias(END),
            *(measure.of_events.alias(name) for name, measure in measures.items()),
        )
        .drop("_block")
    )


def merge_partial_sessions(
    partials_df: DataFrame,
    user: str,
    measures: Mapping[str, Measure],
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Merge partial sessions that overlap or fall within the gap, numbering the results from 1 in `session_seq`.

    Merged sessions are also valid input, so a streaming job can extend and merge the sessions it has stored.
    """
    user_window = Window.partitionBy(user).orderBy(START, END)
    max_previous_end = F.max(to_epoch_minutes(END)).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials_df.withColumn(
            "_opens",
            _is_session_start(to_epoch_minutes(START), max_previous_end, gap_minutes),
        )
        .withColumn("session_seq", F.sum("_opens").over(user_window))
        .groupBy(user, "session_seq")
        .agg(
            F.min(START).alias(START),
            F.max(END).alias(END),
            *(measure.of_parts(name).alias(name) for name, measure in measures.items()),
        )
    )
