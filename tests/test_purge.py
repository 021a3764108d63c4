"""A purge deletes all data for closed accounts, even if it is interrupted and rerun."""

import pytest

from martwright.plans.customers.purge import (
    ID_COLUMNS,
    closed_accounts_purge,
    purge_closed_accounts,
)
from martwright.sources.inputs import read_input
from martwright.sources.table import Table
from tests.support import to_multiset, count_rows_per_file


def read_table_contents(spark, tables_dir):
    return {
        name: to_multiset(Table(spark, f"{tables_dir}/{name}").read())
        for name in ID_COLUMNS
    }


@pytest.fixture(scope="module")
def purged(spark, small_dir, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("purged"))
    assert (
        sum(
            row.rows_removed
            for row in closed_accounts_purge(spark, small_dir, tables_dir).collect()
        )
        > 0
    )
    return tables_dir


def test_only_retained_rows_remain_on_disk_and_second_purge_is_noop(
    spark, small_dir, purged
):
    rows_per_file = count_rows_per_file(purged)
    rerun_report = purge_closed_accounts(spark, small_dir, purged).collect()
    assert count_rows_per_file(purged) == rows_per_file
    assert (
        sum(rows_per_file.values())
        == sum(row.rows_after for row in rerun_report)
        == sum(row.rows_before for row in rerun_report)
    )


def test_interrupted_purge_can_resume(spark, small_dir, purged, target, stop_changes):
    for name in ID_COLUMNS:
        Table(spark, f"{target}/{name}").replace(read_input(spark, small_dir, name))
    with stop_changes(f"{target}/raw_orders"):
        purge_closed_accounts(spark, small_dir, target)
    purge_closed_accounts(spark, small_dir, target)
    assert read_table_contents(spark, target) == read_table_contents(spark, purged)
