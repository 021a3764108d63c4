"""Streaming clickstream ingestion and sessionization.

Both jobs keep their state in their output tables and look up only the events and sessions that a batch
affects. Since late data rules out a watermark, Spark's state store would have to retain every event ID and
session indefinitely.
"""

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from martwright.functions.labels import first_matching_label, funnel_stage
from martwright.functions.payload import flatten_payload, is_json_object
from martwright.jobs import job
from martwright.operators.layouts import compacted, partitioned
from martwright.operators.merge import MatchSpec, build_key_match, build_key_conditions
from martwright.operators.ranges import PeriodPartitioning
from martwright.operators.sessions import (
    END,
    SESSION_GAP_MINUTES,
    START,
    merge_partial_sessions,
    session_parts,
)
from martwright.operators.upserts import UpsertKey, UpsertTable
from martwright.plans import REPORT_DATE
from martwright.plans.clickstream.funnel import (
    SESSION_ATTRIBUTES,
    build_funnel_measures,
    with_funnel_stage,
)
from martwright.session import run_concurrently
from martwright.sources.inputs import mark_landed, stream_input
from martwright.sources.schemas import CLICKSTREAM_SCHEMA, DATE, TEXT, build_schema
from martwright.sources.scratch import cached, create_scratch_folder
from martwright.sources.table import MAX_PARTITIONS, Table
from martwright.streaming.runner import (
    NUM_DELIVERIES,
    process_available_batches,
    replay,
)

# Rows that match on these columns are duplicates of the same event.
EVENT_DEDUP_KEYS = ("event_id", "user_id", "event_ts")


class ClickstreamLanding:
    """The ingestion tables: deduplicated events, quarantined invalid rows, and counts of valid rows received."""

    def __init__(self, spark: SparkSession, folder: str):
        self.events = Table(
            spark,
            f"{folder}/events",
            CLICKSTREAM_SCHEMA,
            partitioned("event_date", F.to_date("event_ts")),
        )
        self.quarantine = Table(
            spark,
            f"{folder}/quarantine",
            build_schema(*CLICKSTREAM_SCHEMA, outcome=TEXT),
            compacted(),
        )
        self.arrivals = Table(
            spark,
            f"{folder}/arrivals",
            build_schema(event_date=DATE, row_count=LongType()),
        )

    def land(self, validated_df: DataFrame, marker: str) -> None:
        """Write a batch whose invalid rows have a non-null `outcome`, skipping tables that already committed it."""
        spark = self.events.spark
        with cached(validated_df):
            valid_df = validated_df.filter("outcome IS NULL").drop("outcome")
            # One row per day. `partitions_of` rejects a batch that reaches the limit.
            daily_counts = _count_by_day(valid_df).limit(MAX_PARTITIONS + 1).toArrow()
            event_dates = self.events.partitions_of(
                spark.createDataFrame(daily_counts, ["event_ts", "row_count"])
            )
            new_rows_by_table = {
                self.events: self._first_deliveries(valid_df, event_dates),
                self.quarantine: validated_df.filter("outcome IS NOT NULL"),
                self.arrivals: spark.createDataFrame(daily_counts).coalesce(1),
            }
            writes = [
                partial(table.append_once, df, marker)
                for table, df in new_rows_by_table.items()
            ]
            run_concurrently(spark, writes)

    def outcomes(self) -> DataFrame:
        """Count rows by day and outcome. Duplicates are the valid rows received minus the rows landed."""
        landed_df = self.events.folder_counts().selectExpr(
            "event_date",
            "stack(2, 'landed', row_count, 'duplicate', -row_count) AS (outcome, row_count)",
        )
        received_df = self.arrivals.read().withColumn("outcome", F.lit("duplicate"))
        invalid_df = self.quarantine.read().selectExpr(
            "to_date(event_ts) AS event_date", "outcome", "1 AS row_count"
        )
        counts_df = received_df.unionByName(landed_df).unionByName(invalid_df)
        totals_df = counts_df.groupBy("event_date", "outcome").agg(
            F.sum("row_count").alias("row_count")
        )
        return totals_df.filter("row_count > 0")

    def _first_deliveries(
        self, valid_df: DataFrame, event_dates: Collection[str] | None = None
    ) -> DataFrame:
        """Return one row per new event, deduplicating within the batch and against the table in one aggregation.

        If `event_dates` is given, only those partitions are scanned.
        """
        existing_keys_df = self.events.read(event_dates).select(*EVENT_DEDUP_KEYS)
        matched_keys_df = build_key_match(
            valid_df, EVENT_DEDUP_KEYS, null_safe=True
        ).matching(existing_keys_df)
        return (
            valid_df.select(
                *EVENT_DEDUP_KEYS,
                F.struct("event_type", "event_payload").alias("content"),
            )
            .unionByName(matched_keys_df, allowMissingColumns=True)
            .groupBy(*EVENT_DEDUP_KEYS)
            .agg(
                F.first("content").alias("content"),
                F.every(F.col("content").isNotNull()).alias("is_new"),
            )
            .filter("is_new")
            .select(*EVENT_DEDUP_KEYS, "content.*")
        )


def landed_path(target: str, day: date) -> str:
    """Return the path that downstream jobs wait on for the clickstream to be complete through `day`."""
    return f"{target}/landed/{day}"


@job
def update_clickstream_landing(
    spark: SparkSession, landing: str, target: str, completes: date | None = None
) -> DataFrame:
    """Deduplicate new events into daily partitions. If `completes` is given, mark that date as landed."""
    rejection_rules = [
        ("no_event_id", F.col("event_id").isNull()),
        ("no_event_ts", F.col("event_ts").isNull()),
        ("bad_payload", ~is_json_object(F.col("event_payload"))),
    ]
    tables = ClickstreamLanding(spark, target)
    validated_df = stream_input(spark, landing, "bi_raw_events").withColumn(
        "outcome", first_matching_label(rejection_rules)
    )
    process_available_batches(
        validated_df,
        tables.land,
        target,
        [tables.events, tables.quarantine, tables.arrivals],
    )
    if completes:
        mark_landed(spark, landed_path(target, completes))
    return tables.outcomes()


@job
def update_session_funnel(
    spark: SparkSession,
    landing: str,
    target: str,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Update the stored sessions with new events. A late event may merge two sessions into one."""
    measures = build_funnel_measures()
    build_partials = partial(
        session_parts,
        user="user_id",
        time="event_ts",
        measures=measures,
        gap_minutes=gap_minutes,
    )
    events_df = flatten_payload(
        stream_input(spark, landing, "bi_raw_events").drop("event_id"),
        SESSION_ATTRIBUTES,
    )
    schema = build_schema(*build_partials(events_df).schema, funnel_stage=TEXT)
    key = UpsertKey(["user_id", START], null_safe=True, explicit_removals=True)
    sessions = UpsertTable(
        spark, f"{target}/sessions", schema, key, PeriodPartitioning(START, "week")
    )

    def merge_sessions(partials_df: DataFrame) -> DataFrame:
        return merge_partial_sessions(
            partials_df, "user_id", measures, gap_minutes
        ).withColumn("funnel_stage", funnel_stage())

    def upsert_batch(batch_df: DataFrame, marker: str) -> None:
        if sessions.stored.has_reached(marker):
            return
        if sessions.stored.is_empty:
            sessions.upsert(merge_sessions(build_partials(batch_df)), marker)
            return
        with cached(build_partials(batch_df)) as partials_df, cached(
            _filter_mergeable_sessions(sessions.read(), partials_df, gap_minutes)
        ) as affected_df:
            sessions.upsert(
                merge_sessions(
                    affected_df.drop("funnel_stage").unionByName(partials_df)
                ),
                marker,
                removed=affected_df,
            )

    process_available_batches(events_df, upsert_batch, target, [sessions.stored])
    return with_funnel_stage(sessions.read())


@job
def stream_clickstream_landing(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    target: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the raw clickstream into a date-partitioned table, dropping duplicates and quarantining invalid rows."""
    target = target or create_scratch_folder(spark)
    outcomes_df = replay(
        spark, data_dir, "bi_raw_events", update_clickstream_landing, target, deliveries
    )
    mark_landed(spark, landed_path(target, run_date))
    return outcomes_df


@job
def stream_session_funnel(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the clickstream as a stream into a table of sessions with their funnel stage."""
    return replay(
        spark, data_dir, "bi_raw_events", update_session_funnel, target, deliveries
    )


def _count_by_day(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.count("*").alias("row_count")
    )


def _filter_mergeable_sessions(
    sessions_df: DataFrame, partials_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return sessions within the session gap of the time range covered by their user's new partial sessions."""
    margin = F.lit(timedelta(minutes=gap_minutes + 1))
    user_keys, key_conditions = build_key_conditions(["user_id"], null_safe=True)
    ranges_df = partials_df.groupBy(*user_keys).agg(
        (F.min(START) - margin).alias("_from"), (F.max(END) + margin).alias("_until")
    )
    # The batch-wide lower bound does not change the result, but lets the scan skip older files.
    lower_bound = F.lit(
        partials_df.agg((F.min(START) - margin).cast("string")).first()[0]
    ).cast("timestamp_ntz")
    overlap_conditions = [F.col(END) >= F.col("_from"), F.col(START) <= F.col("_until")]
    return MatchSpec(ranges_df, [*key_conditions, *overlap_conditions]).matching(
        sessions_df.filter(F.col(END) >= lower_bound)
    )
