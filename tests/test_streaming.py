"""Tests that streams neither lose nor duplicate rows after a crash, and handle late-arriving data."""

from pathlib import Path

import pytest

from martwright.plans import REPORT_DATE
from martwright.sources.inputs import InputNotReadyError, require_landed
from martwright.streaming import clickstream, orders
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    list_data_files,
    final_plan,
    sum_scan_metric,
    count_rows_per_file,
    write_inputs,
    write_rows,
)


def test_state_partition_count_ignores_session_shuffle_partitions(
    spark, small_dir, target, setting
):
    setting("spark.sql.shuffle.partitions", "500")
    orders.stream_daily_snapshot(spark, small_dir, target, deliveries=1)
    assert (
        len(list(Path(target, "checkpoint/state/0").glob("[0-9]*")))
        == orders.SNAPSHOT_STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_micro_batch_directories_are_compacted(spark, small_dir, target, monkeypatch):
    monkeypatch.setattr("martwright.operators.layouts.MAX_ADDITIONS", 1)
    job = clickstream.stream_clickstream_landing
    assert_matches_sql(job, job(spark, small_dir, target=target), small_dir)
    tables = clickstream.ClickstreamLanding(spark, target)
    assert len(tables.arrivals.partitions) == 1 and len(
        tables.events.partitions
    ) == len(set(tables.events.partitions))


def test_late_event_merges_two_sessions_across_midnight(spark, tmp_path, target):
    def ingest_events(event_type, *timestamps):
        rows = [
            {"user_id": "C1", "event_ts": at(ts), "event_type": event_type}
            for ts in timestamps
        ]
        write_rows(
            tmp_path / "landing" / f"{event_type}.parquet", "bi_raw_events", rows
        )
        return clickstream.update_session_funnel(
            spark, str(tmp_path / "landing"), target
        )

    before = ingest_events(
        "PAGE_VIEW", "2024-04-01 12:00", "2024-05-01 23:30", "2024-05-02 00:30:59"
    )
    after = ingest_events("CHECKOUT", "2024-05-02 00:00")
    assert before.count() == 3
    assert to_multiset(
        after.select(
            "session_start_ts",
            "events_in_session",
            "distinct_event_types",
            "funnel_stage",
        )
    ) == to_multiset(
        [
            (at("2024-04-01 12:00"), 1, 1, "BROWSE_ONLY"),
            (at("2024-05-01 23:30"), 3, 2, "CHECKOUT_DROP"),
        ]
    )
    assert set(list_data_files(before)) < set(list_data_files(after))


def test_reading_sessions_scans_each_stored_row_once(spark, small_dir, target, setting):
    sessions = clickstream.stream_session_funnel(spark, small_dir, target)
    setting("spark.sql.adaptive.enabled", "false")
    assert sum_scan_metric(sessions, "numOutputRows") == sum(
        count_rows_per_file(f"{target}/sessions").values()
    )


def test_landing_stores_raw_rows_and_writes_marker_only_when_complete(
    spark, tmp_path, target
):
    # The payloads are synthetic; the second is intentionally truncated.
    event = {
        "event_id": "e1",
        "event_ts": at("2024-05-31"),
        "event_payload": '{ "a": 1 }',
    }
    landing_dir = tmp_path / "landing"
    marker_path = clickstream.landed_path(target, REPORT_DATE)

    write_rows(
        landing_dir / "first.parquet",
        "bi_raw_events",
        [event, event | {"event_payload": '{ "a"'}],
    )
    clickstream.update_clickstream_landing(spark, str(landing_dir), target)
    with pytest.raises(InputNotReadyError):
        require_landed(spark, marker_path)

    write_rows(
        landing_dir / "second.parquet",
        "bi_raw_events",
        [event | {"event_payload": "{}"}],
    )
    outcomes = clickstream.update_clickstream_landing(
        spark, str(landing_dir), target, completes=REPORT_DATE
    )
    require_landed(spark, marker_path)

    tables = clickstream.ClickstreamLanding(spark, target)
    assert dict(outcomes.drop("event_date").collect()) == {
        "landed": 1,
        "duplicate": 1,
        "bad_payload": 1,
    }
    assert tables.events.read([REPORT_DATE]).collect() == [
        ("e1", None, at("2024-05-31"), None, '{ "a": 1 }')
    ]
    assert tables.quarantine.read().select("event_payload", "outcome").collect() == [
        ('{ "a"', "bad_payload")
    ]


def test_landed_events_are_counted_without_full_scan(spark, tmp_path, target, setting):
    events = [
        {"event_id": str(i), "event_ts": at("2024-05-31"), "event_payload": "{}"}
        for i in range(500)
    ]
    write_rows(tmp_path / "landing" / "events.parquet", "bi_raw_events", events)
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.exchange.reuse", "false")
    original_conf = spark.conf.getAll
    outcomes = clickstream.update_clickstream_landing(
        spark, str(tmp_path / "landing"), target
    )
    file_count = len(count_rows_per_file(f"{target}/events"))
    arrival_count = sum(count_rows_per_file(f"{target}/arrivals").values())
    assert sum_scan_metric(outcomes, "numOutputRows") == file_count + arrival_count
    assert final_plan(outcomes).count("Exchange hashpartitioning") == 2
    assert outcomes.collect() == [(REPORT_DATE, "landed", 500)]
    assert spark.conf.getAll == original_conf


def test_landing_handles_nulls_duplicates_extreme_dates_and_empty_batches(
    spark, tmp_path, target
):
    event = {
        "event_id": "e1",
        "event_ts": at("2024-05-31 23:59:59"),
        "event_payload": "{}",
    }
    date_outliers = [
        event | {"event_ts": at(day)}
        for day in ("0001-01-01", "1582-10-10", "1969-12-31 23:59", "9999-12-31")
    ]
    batches = [
        [],
        [event | {name: None} for name in event],
        [event, event, *date_outliers],
        [*date_outliers, event | {"user_id": ""}],
    ]
    cumulative_rows = []
    for batch_id, rows in enumerate(batches):
        cumulative_rows += rows
        write_rows(tmp_path / "landing" / f"{batch_id}.parquet", "bi_raw_events", rows)
        outcomes = clickstream.update_clickstream_landing(
            spark, str(tmp_path / "landing"), target
        )
        input_dir = write_inputs(
            tmp_path / f"inputs-{batch_id}", bi_raw_events=cumulative_rows
        )
        assert_matches_sql(clickstream.stream_clickstream_landing, outcomes, input_dir)
