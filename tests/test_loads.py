"""Rows that violate the declared schema are quarantined with their original values."""

from pathlib import Path

import pytest

from martwright.plans.audit.base_tables import base_tables_load
from martwright.plans.audit.migration import ConversionError, migrated_orders_load
from martwright.sources.catalog import Database
from martwright.sources.table import Table
from tests.support import to_multiset, write_inputs

# Synthetic export whose second row is intentionally malformed.
EXPORT_ROWS = [
    {"order_id": "a", "total_amount": "1.005"},
    {"order_id": "b", "order_date": "31/01/2024", "is_gift": "?"},
]


def test_rejected_rows_list_invalid_columns_and_load_is_idempotent(
    spark, tmp_path, target
):
    customers = [{"name": "😀" * 100}, {"name": "n" * 101, "segment": " " * 21}]
    input_dir = write_inputs(tmp_path / "inputs", raw_customers=customers)
    first_report, second_report = (
        to_multiset(base_tables_load(spark, input_dir, target)) for _ in range(2)
    )
    rejected_df = Database(spark, target).read("raw_customers_rejected")
    assert first_report == second_report and ("raw_customers", 2, 1, 1) in second_report
    assert rejected_df.select("name", "offending_columns").collect() == [
        ("n" * 101, "name,segment")
    ]


def test_quarantine_preserves_raw_values(spark, tmp_path, target):
    migrated_orders_load(
        spark,
        write_inputs(tmp_path / "inputs", migrated_orders=EXPORT_ROWS),
        target=target,
    )
    [valid_row], [invalid_row] = (
        Table(spark, f"{target}/{name}").read().collect()
        for name in ("orders", "quarantine")
    )
    assert (valid_row.order_id, str(valid_row.total_amount)) == ("a", "1.01")
    assert (
        invalid_row.order_date,
        invalid_row.is_gift,
        invalid_row.faulty_columns,
    ) == ("31/01/2024", "?", "order_date,is_gift")


def test_strict_load_fails_before_writing(spark, tmp_path, target):
    with pytest.raises(ConversionError, match="order_date,is_gift"):
        migrated_orders_load(
            spark,
            write_inputs(tmp_path / "bad", migrated_orders=EXPORT_ROWS),
            strict=True,
            target=target,
        )
    assert not Path(target).exists()
    assert (
        migrated_orders_load(
            spark,
            write_inputs(tmp_path / "good", migrated_orders=EXPORT_ROWS[:1]),
            True,
        ).count()
        == 1
    )
