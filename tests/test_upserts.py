"""Tests that upserts replace the correct rows with minimal write amplification."""

from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import IntegerType

from martwright.operators.ranges import PeriodPartitioning
from martwright.operators.upserts import (
    RECENT,
    DELTA_PARTITIONS,
    UpsertKey,
    UpsertTable,
)
from martwright.plans.orders.changes import merge_order_versions
from martwright.plans.orders.etl import run_daily_orders
from martwright.plans.storage.maintenance import (
    compact_table,
    delete_rows,
    read_period,
    read_table,
)
from martwright.sources.inputs import read_input
from martwright.sources.schemas import DATE, TEXT, build_schema
from martwright.streaming import clickstream, customers, orders
from tests.support import (
    at,
    to_multiset,
    list_data_files,
    final_plan,
    frame,
    count_rows_per_file,
    write_inputs,
    write_rows,
)

SCHEMA = build_schema(key=TEXT, day=DATE, value=IntegerType())
JANUARY, MARCH, MAY = (date(2024, month, 5) for month in (1, 3, 5))
ROWS = [("a", JANUARY, 1), ("b", MARCH, 2), ("c", None, 3), (None, JANUARY, None)]

LATE_TS = at("2024-05-30 12:00")
ORDER = {
    "order_id": "SO-1",
    "customer_id": "C5",
    "order_ts": LATE_TS,
    "order_amount": Decimal(1),
}
EVENT = {"event_id": "new", "user_id": "C1", "event_ts": LATE_TS, "event_payload": "{}"}
CHANGE = {
    "change_id": 10**9,
    "customer_id": "C5",
    "change_type": "U",
    "changed_at": LATE_TS,
    "name": "New",
}
STREAMS = {
    "orders": (
        orders.update_current_orders,
        "src_orders",
        ORDER | {"updated_at": LATE_TS},
    ),
    "snapshot": (orders.update_daily_snapshot, "bi_orders", ORDER),
    "tiers": (orders.update_loyalty_tiers, "bi_orders", ORDER),
    "history": (customers.update_customer_history, "customer_changes", CHANGE),
    "sessions": (clickstream.update_session_funnel, "bi_raw_events", EVENT),
    "landing": (clickstream.update_clickstream_landing, "bi_raw_events", EVENT),
}


def create_upsert_table(spark, target, key):
    return UpsertTable(
        spark, target, SCHEMA, key, PeriodPartitioning("day", "month")
    ).replace(frame(spark, ROWS, SCHEMA))


def count_rows_written(target, write_fn):
    existing_files = count_rows_per_file(target)
    write_fn()
    return sum(
        row_count
        for file, row_count in count_rows_per_file(target).items()
        if file not in existing_files
    )


def test_upsert_keeps_duplicates_never_matches_null_keys_and_moves_rows_across_partitions(
    spark, target
):
    table = create_upsert_table(spark, target, UpsertKey(["key"]))
    batch = [("b", MAY, 5), ("b", MAY, 5), ("d", None, 6), (None, MAY, 7)]
    unaffected_files = list_data_files(table.read(["2024-01-01", None]))
    expected = to_multiset([ROWS[0], *ROWS[2:], *batch])
    table.upsert(frame(spark, batch, SCHEMA))
    for _ in range(2):
        assert to_multiset(read_table(spark, target)) == expected
        assert to_multiset(
            read_period(spark, target, MARCH, date(2024, 6, 1))
        ) == to_multiset(batch) - to_multiset(batch[2:3])
        table.fold()
    assert RECENT not in table.partitions and set(unaffected_files) < set(
        list_data_files(table.read())
    )


def test_upsert_handles_deletes_null_safe_keys_and_periodic_compaction(
    spark, target, monkeypatch
):
    monkeypatch.setattr("martwright.operators.upserts.BATCHES_PER_FOLD", 3)
    table = create_upsert_table(spark, target, UpsertKey(["key"], null_safe=True))
    table.upsert(frame(spark, [], SCHEMA), removed=frame(spark, ROWS[:2], SCHEMA))
    for value in range(3):
        table.upsert(frame(spark, [(None, MAY, value), ("a", MAY, value)], SCHEMA))
        assert to_multiset(table.read()) == to_multiset(
            [ROWS[2], (None, MAY, value), ("a", MAY, value)]
        )
    assert table.partitions.count(RECENT) == 1


def test_explicit_removals_apply_to_existing_table_and_are_compacted(
    spark, target, monkeypatch
):
    monkeypatch.setattr("martwright.operators.upserts.BATCHES_PER_FOLD", 4)
    make_df = partial(frame, spark, schema=SCHEMA)
    late_rows = [("b", MAY, 5), (None, MAY, 6)]
    create_upsert_table(spark, target, UpsertKey(["key"], null_safe=True)).upsert(
        make_df([]), removed=make_df(ROWS[:1])
    )
    key = UpsertKey(["key"], null_safe=True, explicit_removals=True)
    table = UpsertTable(spark, target, SCHEMA, key, PeriodPartitioning("day", "month"))

    table.upsert(make_df([]), removed=make_df(ROWS[1:2]))
    assert to_multiset(table.read()) == to_multiset(ROWS[2:])
    table.upsert(make_df(late_rows))
    assert to_multiset(read_table(spark, target)) == to_multiset([ROWS[2], *late_rows])
    assert to_multiset(
        read_period(spark, target, JANUARY, date(2024, 6, 1))
    ) == to_multiset(late_rows)
    table.upsert(make_df([]), removed=make_df(ROWS[2:3]))
    assert to_multiset(table.read()) == to_multiset(late_rows) and not set(
        DELTA_PARTITIONS
    ) & set(table.partitions)


def test_older_version_never_overwrites_newer_version(spark, target):
    table = UpsertTable(
        spark,
        target,
        SCHEMA,
        UpsertKey(["key"], precedence=["value"]),
        PeriodPartitioning("day", "month"),
    )
    newer = [("a", MAY, 2), ("b", None, 1)]
    older = [("a", MARCH, 1), ("a", MARCH, 0), ("b", MARCH, None)]
    for batch in (older, newer, older):
        table.upsert(frame(spark, batch, SCHEMA))
    assert (
        to_multiset(table.read())
        == to_multiset(compact_table(spark, target, ["key"]))
        == to_multiset(newer)
    )


def test_delete_does_not_restore_superseded_row(spark, target):
    create_upsert_table(spark, target, UpsertKey(["key"])).upsert(
        frame(spark, [("a", MAY, 9)], SCHEMA)
    )
    assert to_multiset(delete_rows(spark, target, "value = 9")) == to_multiset(ROWS[1:])


def test_single_order_update_writes_few_rows_to_large_mart(
    spark, data_dir, tmp_path, target
):
    first_run_ts = at("2024-05-30 02:00")
    second_run_ts = at("2024-05-31 02:00")
    existing_order = read_input(spark, data_dir, "src_orders").dropna().first().asDict()
    updates_dir = write_inputs(
        tmp_path / "inputs", src_orders=[existing_order | {"updated_at": LATE_TS}]
    )
    run_daily_orders(spark, data_dir, target, first_run_ts, retries=0)
    merge_order_versions(spark, data_dir, f"{target}/newest", "all")
    assert (
        count_rows_written(
            target,
            partial(
                run_daily_orders,
                spark,
                updates_dir,
                target,
                second_run_ts,
                first_run_ts,
                retries=0,
            ),
        )
        <= 5
    )
    assert (
        count_rows_written(
            target,
            partial(
                merge_order_versions, spark, updates_dir, f"{target}/newest", "one"
            ),
        )
        == 1
    )


@pytest.mark.parametrize("stream", STREAMS)
def test_single_row_batch_writes_few_rows_and_mismatched_checkpoint_fails(
    spark, data_dir, tmp_path, target, stream
):
    update_fn, input_name, row = STREAMS[stream]
    update_fn = (
        partial(update_fn, data_dir=data_dir) if stream == "tiers" else update_fn
    )
    landing_dir = tmp_path / "landing"
    write_rows(
        landing_dir / "all.parquet",
        input_name,
        pq.read_table(f"{data_dir}/{input_name}.parquet").to_pylist(),
    )
    assert (
        count_rows_written(target, partial(update_fn, spark, str(landing_dir), target))
        > 500
    )

    write_rows(landing_dir / "one.parquet", input_name, [row])
    assert (
        1
        <= count_rows_written(
            target, partial(update_fn, spark, str(landing_dir), target)
        )
        <= 5
    )

    target_without_checkpoint = copytree(
        target, tmp_path / "copy", ignore=ignore_patterns("checkpoint")
    )
    with pytest.raises(StreamingQueryException, match="not filled from the checkpoint"):
        update_fn(spark, str(landing_dir), str(target_without_checkpoint))


def test_landed_events_are_filtered_to_batch_with_broadcast_semi_join(
    spark, data_dir, tmp_path, target
):
    tables = clickstream.ClickstreamLanding(spark, target)
    tables.events.replace(read_input(spark, data_dir, "bi_raw_events"))
    write_rows(Path(tmp_path, "one.parquet"), "bi_raw_events", [EVENT])
    plan = final_plan(
        tables._first_deliveries(spark.read.parquet(f"{tmp_path}/one.parquet"))
    )
    assert any(
        "BroadcastHashJoin" in line and "LeftSemi" in line for line in plan.splitlines()
    )
