"""Event-level clickstream jobs."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import instant
from martwright.functions.payload import flatten_payload
from martwright.jobs import job
from martwright.operators.profile import profile_json_paths
from martwright.operators.sessions import SESSION_GAP_MINUTES, sessionize_events
from martwright.sources.inputs import read_input

LOOKBACK = timedelta(days=30)


def recent_events(
    spark: SparkSession, data_dir: str, run_date: date, attributes: Collection[str]
) -> DataFrame:
    """Read events since 30 days before `run_date`, extracting the amount and `attributes` from their payloads."""
    events_df = read_input(spark, data_dir, "bi_raw_events")
    return flatten_payload(
        events_df.filter(F.col("event_ts") >= instant(run_date - LOOKBACK)), attributes
    )


@job
def clickstream_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event's JSON payload into device, page, bucket and amount columns.

    Events with a malformed payload are kept, with `payload_valid` false and nulls in the extracted columns.
    """
    return flatten_payload(read_input(spark, data_dir, "bi_raw_events"))


@job
def clickstream_sessionize(
    spark: SparkSession, data_dir: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Assign event and session sequence numbers over each user's full history, for event-level analysis.

    Timestamp ties are broken by event ID and type. Events with a null timestamp are dropped, and those with a
    null user ID are treated as a single user.
    """
    events_df = read_input(spark, data_dir, "bi_raw_events").drop("event_payload")
    sessionized_df = sessionize_events(
        events_df, "user_id", "event_ts", ["event_id", "event_type"], gap_minutes
    )
    return sessionized_df.select(
        "user_id",
        "rn",
        "event_id",
        "event_ts",
        "event_type",
        "is_new_session",
        "session_seq",
    )


@job
def payload_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payloads for schema drift, listing every JSON path and value type with its count and time range.

    Null and malformed payloads are counted at the path '$' with the type 'invalid'.
    """
    return profile_json_paths(
        read_input(spark, data_dir, "bi_raw_events"), "event_payload", "event_ts"
    )
