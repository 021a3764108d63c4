"""Storage layouts preserve all rows and place them as specified, even when a third are duplicates of one row."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.operators.layouts import clustered, distributed, with_file_position
from martwright.operators.ranges import read_between
from martwright.operators.reshape import union_inherited_tables
from martwright.plans.activity.tables import (
    customer_activity_days,
    customer_activity_instant,
    customer_activity_months,
)
from martwright.plans.storage import maintenance, partitioning, rollover, sorting
from martwright.sources.catalog import Database
from martwright.sources.table import Table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    column,
    list_data_files,
    connect_duckdb,
    final_plan,
    frame,
    sum_scan_metric,
    write_inputs,
)


@pytest.fixture(scope="module", params=["sample", "copies"])
def folder(request, data_dir, small_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    names = (
        "bi_raw_events",
        "bi_orders",
        "bi_fx_rates",
        "src_orders",
        "raw_orders",
        "raw_order_items",
    )
    tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet").to_pylist() for name in names
    }
    skewed_tables = {
        name: rows + [rows[100]] * (len(rows) // 2) + [{}] * 20
        for name, rows in tables.items()
    }
    return write_inputs(tmp_path_factory.mktemp("copies"), **skewed_tables)


def stored(spark, input_dir, job, source_table):
    """Run a layout job, assert that it preserves the source rows, and return a DuckDB connection to its result."""
    connection = connect_duckdb(input_dir, result=job(spark, input_dir))
    assert_same_rows(
        connection,
        f"SELECT {', '.join(connection.view(source_table).columns)} FROM result",
        f"FROM {source_table}",
    )
    return connection


def assert_even_files(connection, at_least):
    file_numbers, row_counts = zip(
        *connection.sql(
            "SELECT file_no, count(*) FROM result GROUP BY 1 ORDER BY 1"
        ).fetchall()
    )
    assert len(file_numbers) >= at_least and file_numbers == tuple(
        range(1, len(file_numbers) + 1)
    )
    assert max(row_counts) <= 2 * sum(row_counts) / len(row_counts)


def assert_sorted(connection, sort_key, window_spec):
    ranked_sql = (
        f"SELECT *, dense_rank() OVER (ORDER BY {sort_key}) AS rank FROM result"
    )
    assert not connection.sql(
        f"FROM ({ranked_sql}) QUALIFY rank < lag(rank) OVER ({window_spec})"
    ).fetchall()


def assert_rows_numbered(connection):
    misnumbered_sql = "FROM result QUALIFY row_no <> row_number() OVER (PARTITION BY file_no ORDER BY row_no)"
    assert not connection.sql(misnumbered_sql).fetchall()


def test_clustering_writes_balanced_files_in_key_order(spark, folder):
    connection = stored(
        spark, folder, sorting.clickstream_cluster_by_user, "bi_raw_events"
    )
    assert_even_files(connection, at_least=16)
    assert_sorted(
        connection,
        "user_id NULLS FIRST, event_ts NULLS FIRST",
        "ORDER BY file_no, rank",
    )


def test_compound_sort_orders_each_file(spark, folder):
    connection = stored(spark, folder, sorting.orders_compound_sort, "bi_orders")
    assert_sorted(
        connection,
        "country_code, customer_id, order_ts",
        "PARTITION BY file_no ORDER BY row_no",
    )
    assert_rows_numbered(connection)


def test_interleaved_sort_narrows_file_min_max_ranges_on_both_columns(spark, folder):
    connection = stored(spark, folder, sorting.orders_interleaved_sort, "bi_orders")
    assert_even_files(connection, at_least=16)
    for name in ("customer_id", "order_ts"):
        range_coverage_sql = f"""
            SELECT avg((SELECT count_if({name} BETWEEN low AND high) / count({name}) FROM result))
            FROM (SELECT min({name}) AS low, max({name}) AS high FROM result GROUP BY file_no)
        """
        assert connection.sql(range_coverage_sql).fetchall()[0][0] < 0.6


def test_compaction_merges_files_and_restores_sort_order(spark, folder):
    connection = stored(spark, folder, maintenance.orders_compaction, "src_orders")
    [(files_before, files_after)] = connection.sql(
        "SELECT files_before, max(file_no) FROM result GROUP BY 1"
    ).fetchall()
    assert files_before >= 64 and files_after <= math.ceil(files_before / 4)
    assert_sorted(connection, "order_ts NULLS LAST", "ORDER BY file_no, row_no")
    assert_rows_numbered(connection)


def test_daily_files_are_balanced_and_within_row_limit(spark, folder):
    connection = connect_duckdb(
        folder, result=maintenance.clickstream_even_files(spark, folder)
    )
    daily_counts_sql = "SELECT event_ts::DATE AS event_date, count(*) AS row_count FROM bi_raw_events GROUP BY 1"
    assert_same_rows(
        connection, "SELECT event_date, row_count FROM result", daily_counts_sql
    )
    for _, row_count, file_count, min_rows, max_rows in connection.sql(
        "FROM result"
    ).fetchall():
        assert max_rows / 3 <= min_rows <= max_rows <= 100
        assert file_count <= 2 * math.ceil(row_count / 100)


def test_distribution_styles(spark, folder):
    slices = partitioning.orders_distribution_styles(spark, folder).collect()
    even, by_key, replicated = (
        [row for row in slices if row.style == style]
        for style in ("even", "key", "all")
    )
    [(order_count, customer_count)] = (
        connect_duckdb(folder)
        .sql("SELECT count(*), count(DISTINCT customer_id) FROM bi_orders")
        .fetchall()
    )
    [rate_counts] = (
        connect_duckdb(folder)
        .sql("SELECT count(*), count(DISTINCT currency_code) FROM bi_fx_rates")
        .fetchall()
    )

    assert all(
        sorted(row.slice_no for row in style) == list(range(8))
        for style in (even, by_key, replicated)
    )
    assert (
        sum(row.row_count for row in even)
        == sum(row.row_count for row in by_key)
        == order_count
    )
    assert all(abs(row.row_count - order_count / 8) <= 1 for row in even)
    assert sum(row.key_count for row in by_key) == customer_count
    assert {(row.row_count, row.key_count) for row in replicated} == {rate_counts}


def test_hash_partitions_match_and_join_without_shuffle(spark, folder, target, setting):
    result_df = partitioning.orders_partition_by_hash(spark, folder, target=target)
    counts_sql = """
        SELECT order_id, count(*) FILTER (is_order) AS order_rows, count(*) FILTER (NOT is_order) AS item_rows
        FROM (SELECT order_id, true AS is_order FROM raw_orders UNION ALL SELECT order_id, false FROM raw_order_items)
        GROUP BY 1
    """
    assert_same_rows(
        connect_duckdb(folder, result=result_df),
        "SELECT * EXCLUDE (partition_no) FROM result",
        counts_sql,
    )
    assert result_df.filter("partition_no <> pmod(hash(order_id), 16)").isEmpty()

    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    catalog = Database(spark, target)
    assert "Exchange" not in final_plan(
        catalog.read("raw_orders").join(catalog.read("raw_order_items"), "order_id")
    )


def test_month_filter_prunes_partitions(spark, small_dir, target):
    partitioning.events_partition_by_month(spark, small_dir, target=target)
    table = Table(spark, target)
    march_df = table.scan().filter("event_month = DATE '2024-03-01'")
    assert (
        sum_scan_metric(march_df, "numFiles")
        == len(list_data_files(table.read([date(2024, 3, 1)])))
        == 1
    )


def test_range_read_prunes_partitions(spark, small_dir, target):
    partitioning.orders_partition_by_range(
        spark, small_dir, quantity_bounds=[1, 2, 4], target=target
    )
    items_df = read_between(Table(spark, f"{target}/raw_order_items"), 2, 4)
    assert {file.parent.name for file in list_data_files(items_df)} == {"range_start=2"}
    assert set(column(items_df, "quantity")) == {2, 3}
    orders_df = maintenance.read_period(
        spark, f"{target}/raw_orders", date(2024, 1, 10), date(2024, 1, 20)
    )
    assert {file.parent.name for file in list_data_files(orders_df)} == {
        "range_start=2024-01-01"
    }


def test_single_day_activity_read_prunes_to_its_month_partition(
    spark, small_dir, target
):
    activity_df = customer_activity_instant(spark, small_dir, target=target)
    day_df = maintenance.read_period(
        spark, f"{target}/customer_analytics", date(2024, 4, 30), date(2024, 5, 1)
    )
    assert {file.parent.name for file in list_data_files(day_df)} == {
        "event_month=2024-04-01"
    }
    assert (
        to_multiset(day_df)
        == to_multiset(activity_df.filter("event_date = DATE '2024-04-30'"))
        != to_multiset([])
    )


def test_interrupted_rollover_resumes_without_rewriting_retained_partitions(
    spark, small_dir, target, stop_changes
):
    with stop_changes(f"{target}/archive"):
        rollover.orders_partition_rollover(spark, small_dir, target=target)
    retained_files = list_data_files(
        maintenance.read_period(
            spark, f"{target}/orders", date(2023, 6, 1), date(2024, 4, 1)
        )
    )
    with stop_changes(f"{target}/orders"):
        rollover.orders_partition_rollover(spark, small_dir, target=target)
    for _ in range(2):
        result_df = rollover.orders_partition_rollover(spark, small_dir, target=target)
        assert_matches_sql(rollover.orders_partition_rollover, result_df, small_dir)
    assert set(retained_files) < set(
        list_data_files(Table(spark, f"{target}/orders").read())
    )


def test_file_numbering_skips_empty_files(spark, target):
    stored_df = (
        Table(spark, target)
        .replace(spark.range(0, 10, numPartitions=2).filter("id >= 5"))
        .read()
    )
    assert (
        len(list_data_files(stored_df)),
        set(column(with_file_position(stored_df), "file_no")),
    ) == (2, {1})


def test_activity_files_are_sized_by_row_count(spark, large_dir, monkeypatch):
    assert len(list_data_files(customer_activity_days(spark, large_dir))) == 1
    monkeypatch.setattr("martwright.plans.activity.tables.ROWS_PER_FILE", 5000)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(customer_activity_days(spark, large_dir))
    ]
    assert len(row_counts) > 5 and 2500 < min(row_counts) <= max(row_counts) < 7500


def test_reload_overwrites_only_its_own_partition(spark, small_dir, empty_dir, target):
    first_load_df = partitioning.land_orders(spark, small_dir, target, date(2024, 5, 6))
    for input_dir in (small_dir, empty_dir):
        partitioning.land_orders(spark, input_dir, target, date(2024, 5, 7))
    assert list_data_files(Table(spark, target).read()) == list_data_files(
        first_load_df
    )


@pytest.mark.parametrize("kind", ["customer", "dates"])
def test_lookups_skip_most_stored_rows(spark, large_dir, kind):
    lookup_df = sorting.events_indexed_lookup(spark, large_dir).filter(
        F.col("lookup_kind") == kind
    )
    assert (
        0
        < sum_scan_metric(lookup_df, "numOutputRows")
        < pq.read_metadata(f"{large_dir}/raw_events.parquet").num_rows / 4
    )


@pytest.mark.parametrize(
    ("job", "partition"),
    [
        (customer_activity_months, "event_date"),
        (customer_activity_instant, "event_month"),
    ],
)
def test_activity_partitions_are_sorted_by_customer(spark, small_dir, job, partition):
    files = list_data_files(job(spark, small_dir))
    assert len(files) > 2
    for file in files:
        customer_ids = pq.ParquetFile(file).read()["customer_id"].to_pylist()
        assert file.parent.name.startswith(f"{partition}=") and customer_ids == sorted(
            customer_ids
        )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (sorting.clickstream_cluster_by_user, 0),
        (sorting.orders_compound_sort, 0),
        (sorting.orders_interleaved_sort, 0),
        (maintenance.clickstream_even_files, 0),
        (maintenance.orders_compaction, 0),
        (partitioning.orders_partition_by_hash, 0),
        (partitioning.orders_distribution_styles, 24),
    ],
)
def test_layout_jobs_handle_empty_tables(spark, empty_dir, job, rows):
    assert len(job(spark, empty_dir).collect()) == rows


def test_invalid_layouts_are_rejected(spark):
    for columns in ([], list("abcde")):
        with pytest.raises(ValueError):
            clustered(columns)
    with pytest.raises(ValueError):
        distributed("key", 8)


@pytest.mark.parametrize("child", ["id int", "id int, amount string"])
def test_child_table_requires_all_parent_columns_with_matching_types(spark, child):
    with pytest.raises(ValueError, match="amount"):
        union_inherited_tables(
            {
                "parent": frame(spark, [], "id int, amount int"),
                "child": frame(spark, [], child),
            }
        )
