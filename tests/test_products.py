"""Order totals are allocated to the cent, and product co-purchase counts are exact for any basket size."""

import re
from collections import defaultdict
from fractions import Fraction

import pytest

from martwright.plans.products.baskets import (
    MAX_PAIRED_BASKET_SIZE,
    products_bought_together,
    find_top_companions,
)
from martwright.plans.products.facts import sales_fact_load
from martwright.session import PARTITION_SIZE_SETTINGS, smaller_tasks
from martwright.sources.inputs import read_input
from martwright.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    connect_duckdb,
    final_plan,
    frame,
    write_inputs,
)

HEADERS_SQL = """
    SELECT DISTINCT ON (order_id) * FROM raw_orders WHERE order_id IS NOT NULL
    ORDER BY order_date DESC NULLS LAST, total_amount DESC NULLS LAST, customer_id DESC NULLS LAST
"""
FACTS_SQL = f"""
    SELECT order_id, product_id, quantity, order_date, customer_id,
           (SELECT max(country) FROM raw_customers c WHERE c.customer_id = h.customer_id) AS country,
           (SELECT max(category) FROM raw_products p WHERE p.product_id = i.product_id) AS category,
           (quantity * unit_price::DECIMAL(28, 2) * (1 - coalesce(discount, 0)))::DECIMAL(28, 4) AS net_amount
    FROM raw_order_items i FULL JOIN ({HEADERS_SQL}) h USING (order_id)
"""
ALLOCATIONS_SQL = f"""
    SELECT order_id, total_amount, net_amount, allocated_amount FROM result LEFT JOIN ({HEADERS_SQL}) USING (order_id)
"""


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_sales_facts_allocate_order_totals_exactly(spark, request, tiny_slices, tables):
    input_dir = request.getfixturevalue(tables)
    connection = connect_duckdb(input_dir, result=sales_fact_load(spark, input_dir))
    assert_same_rows(
        connection, "SELECT * EXCLUDE (allocated_amount) FROM result", FACTS_SQL
    )

    lines_by_order = defaultdict(list)
    for order_id, total, net_amount, allocation in connection.sql(
        ALLOCATIONS_SQL
    ).fetchall():
        lines_by_order[order_id, total].append(
            (Fraction(max(net_amount or 0, 0)), allocation)
        )
    for (_, total), lines in lines_by_order.items():
        weights, allocations = zip(*lines)
        if total is None:
            assert set(allocations) == {None}
            continue
        weights = weights if any(weights) else [1] * len(lines)
        exact_amounts = [Fraction(total) * weight / sum(weights) for weight in weights]
        assert sum(allocations) == total
        assert all(
            abs(Fraction(allocation) - exact) < Fraction(1, 100)
            for allocation, exact in zip(allocations, exact_amounts)
        )


def test_large_basket_threshold_does_not_change_co_purchase_results(spark, small_dir):
    baskets_df = (
        read_input(spark, small_dir, "raw_order_items")
        .select("order_id", "product_id")
        .dropna()
        .distinct()
    )
    assert (
        to_multiset(find_top_companions(baskets_df, 5, largest_paired=3))
        == to_multiset(find_top_companions(baskets_df, 5))
        != to_multiset([])
    )


def test_full_catalog_basket_avoids_pair_explosion(spark):
    full_basket_df = spark.range(100_000).selectExpr(
        "'all' AS order_id", "format_string('P%06d', id) AS product_id"
    )
    baskets_df = full_basket_df.union(
        frame(spark, [("two", "P000001"), ("two", "P099999")], full_basket_df.schema)
    )
    assert sorted(
        find_top_companions(baskets_df, 3)
        .filter("product_id = 'P000001'")
        .drop("product_id")
        .collect()
    ) == [
        ("P000000", 1, 2),
        ("P000002", 1, 3),
        ("P099999", 2, 1),
    ]


def test_plan_shuffles_orders_twice_and_filters_symmetric_pairs(
    spark, small_dir, monkeypatch
):
    captured_dfs = []

    def materialize_spy(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(
        "martwright.plans.products.baskets.materialize", materialize_spy
    )
    captured_dfs.append(products_bought_together(spark, small_dir))
    plans = "".join(map(final_plan, captured_dfs))
    assert plans.count("Exchange hashpartitioning(order_id") == 2
    assert re.search(r"Filter .*low#\d+ <= high#", plans)
    assert re.search("WindowGroupLimit .*Partial", plans)
    assert "BroadcastExchange" not in plans


@pytest.mark.parametrize(
    "long_orders", [(), ("repeats",), ("repeats", "wide", "wider")]
)
def test_co_purchase_counts_handle_nulls_duplicates_and_any_basket_size(
    spark, tmp_path, long_orders
):
    product_ids = [f"P{number}" for number in range(MAX_PAIRED_BASKET_SIZE + 20)]
    large_baskets = {
        "repeats": ["P1", "P7"] * MAX_PAIRED_BASKET_SIZE,
        "wide": product_ids[10:] * 2,
        "wider": product_ids,
    }
    orders = {
        "twice": ["P1", "P1", "P99", None],
        "alone": ["P1"],
        "lonely": ["Q"],
        "no product": [None],
        "": ["", "p1", "é", "P1"],
        None: ["P1", "P2"],
        **{name: large_baskets[name] for name in long_orders},
    }
    lines = [
        {"order_id": order, "product_id": product, "quantity": 1}
        for order in orders
        for product in orders[order]
    ]
    lines += [
        {"order_id": "alone", "product_id": "P2", "quantity": quantity}
        for quantity in (0, -1, None)
    ]
    input_dir = write_inputs(tmp_path, raw_order_items=lines)
    assert_matches_sql(
        products_bought_together, products_bought_together(spark, input_dir), input_dir
    )


def test_smaller_tasks_restores_partition_size_configs_on_exit(spark, setting):
    for config_key in PARTITION_SIZE_SETTINGS:
        setting(config_key, "8m")
    with pytest.raises(InterruptedError), smaller_tasks(spark, factor=2):
        assert set(map(spark.conf.get, PARTITION_SIZE_SETTINGS)) == {str(4 << 20)}
        raise InterruptedError
    assert set(map(spark.conf.get, PARTITION_SIZE_SETTINGS)) == {"8m"}


def test_smaller_tasks_clears_previously_unset_config_on_exit(spark):
    session = spark.newSession()
    config_key = PARTITION_SIZE_SETTINGS[0]
    with smaller_tasks(session, factor=2):
        assert session.conf.get(config_key, None) is not None
    assert session.conf.get(config_key, None) is None
