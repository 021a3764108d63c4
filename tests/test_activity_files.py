"""Test that activity table sorts stay within the per-task memory budget regardless of join fan-out."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from martwright.plans.activity.handover import activity_table_handover
from martwright.plans.activity.tables import (
    TABLE,
    customer_activity_clustered_months,
    customer_activity_days,
)
from martwright.sources.table import Table
from tests.support import column, list_data_files, write_inputs

SORT_BYTES = 100_000
NAME_BYTES = 200
ROWS = 2000


@pytest.fixture
def multiplying_dir(tmp_path, monkeypatch):
    """Write inputs that fan out on join: two customers with long names, each with 10 rows and 100 identical events."""
    monkeypatch.setattr("martwright.operators.layouts.SORT_BYTES_PER_TASK", SORT_BYTES)
    customers = [{"customer_id": key, "name": "n" * NAME_BYTES} for key in ("C2", "C1")]
    events = [
        {"customer_id": key, "event_type": "view", "event_date": date(2024, 4, 20)}
        for key in ("C2", "C1")
    ]
    return write_inputs(
        tmp_path / "inputs", raw_customers=customers * 10, raw_events=events * 100
    )


def assert_clustered_in_bounded_files(df):
    keys_per_file = [
        pq.ParquetFile(file).read()["customer_id"].to_pylist()
        for file in list_data_files(df)
    ]
    row_counts = list(map(len, keys_per_file))
    assert [key for keys in keys_per_file for key in keys] == sorted(
        ["C1", "C2"] * (ROWS // 2)
    )
    assert max(row_counts) * NAME_BYTES <= SORT_BYTES
    assert max(row_counts) < 2 * min(row_counts)


def test_table_handover_writes_sorted_size_bounded_files(
    spark, multiplying_dir, target
):
    metrics_df = activity_table_handover(spark, multiplying_dir, target=target)
    assert column(metrics_df, "row_count") == [ROWS] * 3
    assert_clustered_in_bounded_files(Table(spark, f"{target}/{TABLE}").read())


def test_three_month_activity_writes_sorted_size_bounded_files(spark, multiplying_dir):
    assert_clustered_in_bounded_files(
        customer_activity_clustered_months(spark, multiplying_dir)
    )


def test_ninety_day_activity_writes_sorted_size_bounded_files(spark, multiplying_dir):
    assert_clustered_in_bounded_files(customer_activity_days(spark, multiplying_dir))
