"""Tests that table writes are atomic and rewrite only the affected data."""

import logging
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from martwright.operators.layouts import compact
from martwright.operators.merge import delete_where
from martwright.plans.storage.maintenance import compact_table, delete_rows, read_table
from martwright.sources.schemas import TEXT, MissingColumnsError, build_schema
from martwright.sources.table import Layout, Table
from tests.support import to_multiset, list_data_files, frame, count_rows_per_file

SCHEMA = build_schema(key=TEXT, region=TEXT, value=IntegerType())
ROWS = [
    ("a", "north", 1),
    ("b", "a/b=c 100%", 2),
    ("c", None, 3),
    (None, "north", None),
]


@pytest.fixture
def table(spark, target):
    return Table(spark, target, SCHEMA, Layout("region")).replace(
        frame(spark, ROWS, SCHEMA)
    )


def reopen_table(table):
    return Table(table.spark, table.path)


def test_created_table_is_empty_with_declared_schema(spark, target):
    with pytest.raises(FileNotFoundError):
        Table(spark, target).read()
    Table(spark, target, SCHEMA).create()
    empty_df = Table(spark, target).read()
    assert (empty_df.schema, empty_df.count()) == (SCHEMA, 0)


def test_columns_are_matched_by_name_and_cast(spark, table):
    table.replace(
        frame(
            spark,
            [(7, "south", "d", True)],
            "value bigint, region string, key string, extra boolean",
        )
    )
    assert (
        reopen_table(table).read().schema,
        to_multiset(reopen_table(table).read()),
    ) == (SCHEMA, to_multiset([("d", "south", 7)]))
    with pytest.raises(MissingColumnsError, match="value"):
        table.replace(table.read().drop("value"))


def test_null_and_special_character_partitions_can_be_truncated(spark, table):
    table.replace_partitions([None, "a/b=c 100%"], frame(spark, [], SCHEMA))
    assert to_multiset(table.read()) == to_multiset([ROWS[0], ROWS[3]])


def test_partitions_of_local_dataframe_triggers_no_spark_job(spark, table):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", table.path)
    try:
        partitions = table.partitions_of(frame(spark, ROWS, SCHEMA))
        assert table.partitions_of(frame(spark, [], SCHEMA)) == []
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        sorted(partitions, key=str)
        == sorted(table.partitions_of(table.read()), key=str)
        == [None, "a/b=c 100%", "north"]
    )
    assert sc.statusTracker().getJobIdsForGroup(table.path) == []


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = F.when(
        F.col("key") == "c", F.raise_error("lost executor")
    ).otherwise(0)
    with pytest.raises(Exception, match="lost executor"):
        table.replace(table.read().withColumn("value", failing_expr))
    assert to_multiset(reopen_table(table).read()) == to_multiset(ROWS)


def test_reloads_retain_two_versions_and_clean_up_aborted_writes(
    spark, table, stop_changes
):
    for _ in range(10):
        previous_df = reopen_table(table).read()
        with stop_changes(table.path):
            reopen_table(table).replace(frame(spark, ROWS, SCHEMA))
        reopen_table(table).replace(frame(spark, ROWS, SCHEMA))
    assert (
        to_multiset(previous_df)
        == to_multiset(reopen_table(table).read())
        == to_multiset(ROWS)
    )
    assert sum(count_rows_per_file(table.path).values()) == 2 * len(ROWS)


def test_directories_from_previous_run_are_logged_but_not_deleted(
    spark, table, monkeypatch, caplog
):
    caplog.set_level(logging.INFO, "martwright")
    previous_files = list_data_files(table.read())
    monkeypatch.setattr("martwright.sources.table._own_loads", defaultdict(set))
    for _ in range(3):
        table.replace(frame(spark, ROWS, SCHEMA))
    assert all(
        file.exists() and f"{file.parent}, written by an earlier run" in caplog.text
        for file in previous_files
    )


def test_opening_table_with_mismatched_schema_or_layout_fails(spark, table):
    with pytest.raises(ValueError):
        Table(spark, table.path, build_schema(key=TEXT), table.layout)
    with pytest.raises(ValueError):
        Table(spark, table.path, SCHEMA, Layout("key"))


def test_append_once_is_idempotent_per_batch(spark, table):
    for batch_id in (0, 0, 1, 0):
        reopen_table(table).append_once(frame(spark, ROWS[:1], SCHEMA), batch_id)
    assert reopen_table(table).read().count() == len(ROWS) + 2


def test_delete_preserves_null_predicate_rows_and_unaffected_files(table):
    unaffected_files = list_data_files(table.read([None, "a/b=c 100%"]))
    delete_where(table, F.col("value") < 2)
    files_after_first_delete = list_data_files(table.read())
    delete_where(table, F.col("value") < 2)
    assert (to_multiset(table.read()), list_data_files(table.read())) == (
        to_multiset(ROWS[1:]),
        files_after_first_delete,
    )
    assert set(unaffected_files) < set(list_data_files(table.read()))


def test_aborted_compaction_leaves_table_unchanged(spark, target, stop_changes):
    table = Table(spark, target).replace(frame(spark, ROWS, SCHEMA))
    with stop_changes(target):
        compact(table, ["value"])
    assert list_data_files(reopen_table(table).read()) == list_data_files(table.read())
    assert compact(reopen_table(table), ["value"]).read().collect() == ROWS


def test_compaction_preserves_derived_partitions_and_last_batch_id(spark, target):
    table = Table(spark, target, SCHEMA, Layout("is_large", F.col("value") > 1))
    for batch_id in range(3):
        table.append_once(frame(spark, ROWS, SCHEMA), batch_id)
    compacted_df = compact_table(spark, target, ["key"])
    assert (to_multiset(compacted_df), len(list_data_files(compacted_df))) == (
        to_multiset(ROWS * 3),
        3,
    )
    assert (
        to_multiset(reopen_table(table).read(["true"])),
        reopen_table(table).mark,
    ) == (to_multiset(ROWS[1:3] * 3), 2)


def test_rows_can_be_deleted_and_read_by_path(spark, target):
    Table(spark, target, SCHEMA, Layout("is_large", F.col("value") > 1)).replace(
        frame(spark, ROWS, SCHEMA)
    )
    assert (
        to_multiset(delete_rows(spark, target, "key = 'b'"))
        == to_multiset(read_table(spark, target))
        == to_multiset(ROWS) - to_multiset(ROWS[1:2])
    )
