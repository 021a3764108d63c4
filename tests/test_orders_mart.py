"""Tests for the daily orders job: precondition checks, the incremental load window and restarts."""

import logging
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright.plans.orders.backfill import orders_snapshot_backfill
from martwright.plans.orders.changes import (
    CurrentOrders,
    SummarizedOrders,
    merge_order_versions,
    orders_snapshot_restatement,
)
from martwright.plans.orders.etl import (
    locked_mart,
    orders_etl,
    run_daily_orders,
    with_retries,
)
from martwright.plans.orders.mart import (
    OrdersMart,
    is_visible_at,
    load_mode,
    refresh_snapshot,
    get_snapshot_table,
)
from martwright.plans.orders.quality import orders_quality_metrics
from martwright.plans.orders.recovery import orders_etl_restart
from martwright.sources.inputs import InputNotReadyError, read_input
from martwright.sources.lock import AlreadyRunningError
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    column,
    write_inputs,
    write_rows,
)

RUN_TS = at("2024-05-02 02:00")


@pytest.fixture
def unmarked_dir(tmp_path):
    """Return an input directory with two orders in two part files and no success marker."""
    for number in (1, 2):
        order = {
            "order_id": f"O{number}",
            "order_ts": at("2024-05-02 01:00"),
            "order_amount": Decimal(number),
        }
        write_rows(
            tmp_path / f"inputs/src_orders.parquet/part-{number}.parquet",
            "src_orders",
            [order],
        )
    return str(tmp_path / "inputs")


def test_load_mode_is_full_on_first_run_and_at_month_start():
    assert load_mode(RUN_TS, None) == "full"
    assert load_mode(at("2024-05-01 02:00"), at("2024-04-30 02:00")) == "full"
    assert load_mode(RUN_TS, at("2024-05-01 02:00")) == "incremental"


def test_nothing_is_written_before_upstream_is_ready(
    spark, small_dir, tmp_path, target
):
    with pytest.raises(InputNotReadyError):
        run_daily_orders(
            spark, small_dir, target, RUN_TS, upstream=[str(tmp_path)], retries=0
        )
    assert not Path(target).exists()


def test_multi_file_source_loads_without_success_marker(spark, unmarked_dir):
    report_df = orders_etl(spark, unmarked_dir, RUN_TS, days=1)
    assert report_df.select("mart_rows", "total_orders", "total_revenue").collect() == [
        (2, 2, 3)
    ]


@pytest.mark.parametrize(
    "entries",
    [
        [],
        ["_metadata"],
        ["part-1.parquet", "_temporary/0"],
        ["part-1.parquet", "part-2.parquet._COPYING_"],
    ],
)
def test_nothing_is_written_when_source_is_missing_or_incomplete(
    spark, tmp_path, target, entries
):
    for entry in entries:
        write_rows(tmp_path / "src_orders.parquet" / entry, "src_orders", [])
    with pytest.raises(InputNotReadyError):
        run_daily_orders(spark, str(tmp_path), target, RUN_TS, retries=0)
    assert not Path(target).exists()


def test_source_listed_as_upstream_requires_success_marker(spark, unmarked_dir, target):
    with pytest.raises(InputNotReadyError):
        run_daily_orders(
            spark,
            unmarked_dir,
            target,
            RUN_TS,
            upstream=[f"{unmarked_dir}/src_orders.parquet"],
            retries=0,
        )


def test_lock_prevents_concurrent_runs(spark, small_dir, target):
    with locked_mart(spark, target, []), pytest.raises(AlreadyRunningError):
        run_daily_orders(spark, small_dir, target, RUN_TS, retries=0)
    assert OrdersMart(spark, target).staging.is_empty


def test_error_is_raised_after_retries_are_exhausted():
    attempts = []
    with pytest.raises(ZeroDivisionError):
        with_retries(lambda: attempts.append(1) or 1 / 0, retries=2, delay_seconds=0)
    assert len(attempts) == 3


def test_load_window_is_half_open_in_whole_seconds_and_invalid_rows_are_only_logged(
    spark, tmp_path, target, caplog
):
    update_times = [
        "2024-05-02 01:59:59.9",
        "2024-05-02 02:00",
        "2024-05-03 01:59:59.9",
        "2024-05-03 02:00",
    ]
    rows = [
        {"order_amount": Decimal(number), "updated_at": at(time)}
        for number, time in enumerate(update_times)
    ]
    data_dir = write_inputs(tmp_path / "inputs", src_orders=rows)
    first_ts = at("2024-05-02 02:00:00.5")
    second_ts = at("2024-05-03 02:00:00.5")
    run_daily_orders(spark, data_dir, target, first_ts, retries=0)
    summary_df = run_daily_orders(
        spark, data_dir, target, second_ts, first_ts, retries=0
    )

    mart = OrdersMart(spark, target)
    assert sorted(column(mart.staging.read(), "order_amount")) == [1, 2]
    assert to_multiset(
        mart.orders.read().select("order_amount", "load_ts")
    ) == to_multiset([(0, first_ts), (1, second_ts), (2, second_ts)])
    assert summary_df.collect() == [
        (date(2024, 5, 3), "incremental", 3, 3, None, None, None, None)
    ]
    assert "3 of the mart's 3 rows are invalid" in caplog.messages


def test_missed_run_is_logged(spark, empty_dir, target, caplog):
    OrdersMart(spark, target).load_changes(
        read_input(spark, empty_dir, "src_orders"), at("2024-05-03 02:00"), RUN_TS
    )
    assert f"The load of {RUN_TS} is not in the mart" in caplog.text


def test_restart_completes_daily_load_after_two_injected_failures(
    spark, small_dir, target, caplog
):
    caplog.set_level(logging.INFO, "martwright")
    orders_etl_restart(spark, small_dir, first_run_ts=RUN_TS, days=2, target=target)

    failed_tables = [
        message.rpartition("/")[2]
        for message in caplog.messages
        if message.startswith("Attempt failed")
    ]
    mart = OrdersMart(spark, target)
    run_date = date(2024, 5, 3)
    assert failed_tables == ["orders", "daily_snapshot"]
    assert mart.orders.partitions.count("recent") == 1
    assert set(mart.run_log.partitions) == {"2024-05-02", "2024-05-03"}
    assert column(mart.run_log.read([run_date]), "mart_rows") == [
        mart.orders.read().count()
    ]


def test_restart_accepts_source_without_success_marker(spark, unmarked_dir):
    mart_df = orders_etl_restart(spark, unmarked_dir, first_run_ts=RUN_TS, days=2)
    assert sorted(column(mart_df, "order_id")) == ["O1", "O2"]


def test_backfill_accepts_source_without_success_marker(spark, unmarked_dir):
    snapshot_df = orders_snapshot_backfill(
        spark,
        unmarked_dir,
        RUN_TS,
        days=1,
        first_day=RUN_TS.date(),
        last_day=RUN_TS.date(),
    )
    assert snapshot_df.select(
        "snapshot_date", "total_orders", "backfilled"
    ).collect() == [(RUN_TS.date(), 2, True)]


def test_refresh_deletes_snapshot_rows_for_day_without_orders(spark, small_dir, target):
    orders_df = read_input(spark, small_dir, "src_orders")
    snapshot = get_snapshot_table(spark, target)
    refresh_snapshot(snapshot, orders_df, date(2024, 5, 1))
    refresh_snapshot(snapshot, orders_df, date(2024, 5, 2))
    refresh_snapshot(snapshot, orders_df.limit(0), date(2024, 5, 1))
    assert set(column(snapshot.read(), "snapshot_date")) == {date(2024, 5, 2)}


def test_replayed_batch_does_not_duplicate_quarantined_rows(spark, small_dir, target):
    versions_df = read_input(spark, small_dir, "src_orders")
    for _ in range(2):
        merge_order_versions(spark, small_dir, target, "monday")
    quarantined_df = CurrentOrders(spark, target).quarantine.read().drop("batch")
    assert (
        to_multiset(quarantined_df)
        == to_multiset(versions_df.filter(F.col("order_id").isNull()))
        != to_multiset([])
    )


def test_restatement_interrupted_between_table_writes_can_resume(
    spark, small_dir, target, stop_changes
):
    source_df = read_input(spark, small_dir, "src_orders")
    in_initial_load = is_visible_at(at("2024-05-15 02:00"))
    SummarizedOrders(spark, target).load(source_df.filter(in_initial_load))
    with stop_changes(f"{target}/summary"):
        SummarizedOrders(spark, target).upsert(source_df.filter(~in_initial_load))
    SummarizedOrders(spark, target).upsert(source_df.filter(~in_initial_load))
    assert_matches_sql(
        orders_snapshot_restatement,
        SummarizedOrders(spark, target).summary.read(),
        small_dir,
    )


def test_metrics_are_overwritten_only_for_same_run(spark, small_dir, target):
    next_run_ts = at("2024-05-03 02:00")
    for run_ts, rule in (
        (RUN_TS, "first"),
        (next_run_ts, "second"),
        (next_run_ts, "third"),
    ):
        metrics_df = orders_quality_metrics(
            spark, small_dir, run_ts, {rule: "false"}, target
        )
    assert to_multiset(metrics_df.drop("checked_rows")) == to_multiset(
        [("first", 0, RUN_TS), ("third", 0, next_run_ts)]
    )
