"""Job tests on small inputs with hand-computed expected results. All rows and payloads are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from martwright.jobs import get_all_jobs
from tests.support import at, to_multiset, write_inputs

day = date.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs the named job on the given tables and returns its rows as a multiset."""
    return lambda job_name, **tables: to_multiset(
        get_all_jobs()[job_name](spark, write_inputs(tmp_path / "inputs", **tables))
    )


def table(columns, *rows):
    """Build row dicts, casting values to dates, timestamps or decimals based on the column name suffix."""

    def cast_value(name, value):
        if value is None:
            return None
        if name.endswith(("_date", "_ts", "_at")):
            return day(value) if name.endswith("_date") else at(value)
        return (
            Decimal(value)
            if name.endswith(("amount", "revenue", "price", "discount", "usd"))
            else value
        )

    return [
        {
            name: cast_value(name, value)
            for name, value in zip(columns.split(), row, strict=True)
        }
        for row in rows
    ]


VERSIONS = table(
    "order_id order_ts order_status order_amount country_code updated_at",
    ("a", "2024-04-29 01:00", "OPEN", 10, "DE", "2024-04-29 01:00"),
    ("a", "2024-04-29 01:00", "CANCELLED", 10, "DE", "2024-04-29 02:00"),
    (None, "2024-04-30 00:30", "OPEN", 5, None, "2024-04-30 00:30"),
    ("b", "2024-05-01 00:00", "CANCELLED", -1, "US", "2024-05-01 01:59:59"),
    ("a", "2024-05-02 00:10", "OPEN", 12, "DE", "2024-05-02 00:10"),
)


def test_month_start_full_load_restores_superseded_versions(run):
    assert run("orders_etl", src_orders=VERSIONS) == to_multiset(
        [
            (day("2024-04-29"), "full", 1, 0, "DE", 1, 10, 0),
            (day("2024-04-30"), "incremental", 2, 1, None, 1, 5, 0),
            (day("2024-05-01"), "full", 4, 2, "US", 1, -1, 1),
            (day("2024-05-02"), "incremental", 3, 2, "DE", 1, 12, 0),
            (day("2024-05-03"), "incremental", 3, 2, None, None, None, None),
        ]
    )


def test_backfill_computes_metrics_from_mart_not_source(run):
    assert run("orders_snapshot_backfill", src_orders=VERSIONS) == to_multiset(
        [
            (day("2024-04-30"), None, 1, 5, 0, True, 2),
            (day("2024-05-01"), "US", 1, -1, 1, True, 2),
            (day("2024-05-02"), "DE", 1, 12, 0, False, 2),
        ]
    )


ACTIVITY_INPUTS = {
    "raw_customers": table(
        "customer_id name", ("C1", "n" * 101), ("C2", "Idle"), (None, "Nobody")
    ),
    "raw_events": table(
        "customer_id event_type event_date revenue source",
        ("C1", "view", "2024-02-28", None, "ad"),
        ("C1", "view", "2024-02-29", None, ""),
        ("C1", "cart_add", "2024-03-01", None, "ad"),
        ("C1", "purchase", "2024-03-02", "9.50", None),
        ("C1", "VIEW", "2024-04-01", None, None),
        (None, "view", "2024-04-01", None, None),
    ),
}
ACTIVITIES = [
    ("view", day("2024-02-28"), None, "ad"),
    ("view", day("2024-02-29"), None, ""),
    ("cart_add", day("2024-03-01"), None, "ad"),
    ("purchase", day("2024-03-02"), 9.5, "direct"),
]


def activity(start_index, name_length, run_ts, *validity_period):
    return [
        ("C1", "n" * name_length, *event, at(run_ts), source, *map(at, validity_period))
        for *event, source in ACTIVITIES[start_index:]
    ]


@pytest.mark.parametrize(
    ("variant", "first", "width"),
    [
        ("days", 3, 101),
        ("months", 1, 101),
        ("clustered_months", 1, 101),
        ("bounded_months", 1, 100),
        ("instant", 2, 100),
    ],
)
def test_activity_tables(run, variant, first, width):
    assert run(f"customer_activity_{variant}", **ACTIVITY_INPUTS) == to_multiset(
        activity(first, width, "2024-05-31 12:00")
    )


def test_versioned_activity_table(run):
    april_run_ts = "2024-04-30 12:00"
    may_run_ts = "2024-05-31 12:00"
    expected = activity(0, 100, april_run_ts, april_run_ts, may_run_ts) + activity(
        2, 100, may_run_ts, may_run_ts, "9999-12-31"
    )
    assert run("customer_activity_versioned", **ACTIVITY_INPUTS) == to_multiset(
        expected
    )


def test_reconciliation(run):
    source_orders = table(
        "order_id order_date total_amount",
        ("a", "2024-03-09", "1.01"),
        ("b", None, 2),
        ("b", None, 2),
        ("c", None, 3),
    )
    migrated_orders = [
        {"order_id": "a", "order_date": " 03/09/2024", "total_amount": "1.005"},
        {"order_id": "b", "total_amount": "2"},
        {"order_id": "c", "total_amount": "$3", "status": ""},
        {"order_id": "e"},
    ]
    tables = {
        "raw_orders": [*source_orders, {"order_id": "d"}],
        "migrated_orders": migrated_orders,
    }
    assert run("orders_reconcile_by_key", **tables) == to_multiset(
        [
            ("a", 1, 1, "equal", None),
            ("b", 2, 1, "repeated", None),
            ("c", 1, 1, "changed", "status,total_amount"),
            ("d", 1, 0, "missing", None),
            ("e", 0, 1, "extra", None),
        ]
    )
    assert run("orders_reconcile_rows", **tables) == to_multiset(
        [
            ("b", None, None, None, 2, None, None, 2, 1),
            ("c", None, None, None, 3, None, None, 1, 0),
            ("c", None, None, "", None, None, None, 0, 1),
            ("d", None, None, None, None, None, None, 1, 0),
            ("e", None, None, None, None, None, None, 0, 1),
        ]
    )


LINES = table(
    "order_id product_id quantity unit_price discount",
    ("a", "P9", 9, 10, "0.5"),
    ("a", "P9", 9, 10, "0.5"),
    ("a", "P10", 10, 9, None),
    ("b", None, None, "-0.5", None),
    (None, "", -1, 1, None),
)


def test_statistics_compute_min_max_in_native_column_type(run):
    statistics = run("table_statistics", raw_order_items=LINES)
    assert (
        len(statistics) == 32
        and ("raw_orders", "status", 0, 0, 0, None, None) in statistics
    )
    assert {row[1:] for row in statistics if row[0] == "raw_order_items"} == {
        ("order_id", 5, 1, 2, "a", "b"),
        ("product_id", 5, 1, 3, "", "P9"),
        ("quantity", 5, 1, 3, "-1", "10"),
        ("unit_price", 5, 0, 4, "-0.50", "10.00"),
        ("discount", 5, 3, 1, "0.50", "0.50"),
    }


def test_join_key_audit_reports_unmatched_rows_and_fan_out(run):
    orders = table("order_id customer_id", ("a", "C1"), ("a", None))
    usd_orders = table("currency_code order_ts", ("USD", "2024-01-01"), ("USD", None))
    assert run(
        "join_key_audit", raw_order_items=LINES, raw_orders=orders, bi_orders=usd_orders
    ) == to_multiset(
        [
            ("event_customer", 0, 0, 0, 0, 0),
            ("order_customer", 2, 1, 1, 0, 0),
            ("item_order", 5, 1, 1, 3, 6),
            ("item_product", 5, 1, 4, 0, 0),
            ("order_rate", 2, 1, 1, 0, 0),
        ]
    )


def test_product_arrays(run):
    expected = [("a", ["P10", "P9", "P9"], 3, 28), ("b", [], 1, None)]
    assert run("order_product_arrays", raw_order_items=LINES) == to_multiset(expected)


def test_top_products_share_rank_on_ties_and_count_each_line_once(run):
    lines = LINES + table(
        "order_id product_id quantity unit_price",
        *(("a", f"P{n}", 1, n) for n in (1, 2, 3)),
    )
    orders = table("order_id order_date", ("a", "2024-02-01"), ("a", "2024-01-31"))
    expected_ranks = [
        ("P9", 18, 90, 1),
        ("P10", 10, 90, 1),
        ("P3", 1, 3, 2),
        ("P2", 1, 2, 3),
    ]
    assert run(
        "category_top_products", raw_order_items=lines, raw_orders=orders
    ) == to_multiset(
        (day("2024-01-01"), None, product, units, revenue, 186, rank)
        for product, units, revenue, rank in expected_ranks
    )


def payload(device_os=None, bucket=None, value=None):
    return json.dumps(
        {
            "device": {"os": device_os},
            "experiment": {"bucket": bucket},
            "commerce": {"value": value},
        }
    )


CLICKS = table(
    "user_id event_ts event_type event_payload",
    ("u1", "2024-04-30 23:59", "PURCHASE", payload("ios", "control", 99)),
    ("u1", "2024-05-01 23:50", "ADD_TO_CART", payload("ios", "control")),
    ("u1", "2024-05-02 00:20", "CHECKOUT", payload("android")),
    ("u2", "2024-05-01 10:00", "PAGE_VIEW", payload("ios", "control", "4.995")),
    ("u3", "2024-05-01 10:00", "ADD_TO_CART", payload(None, "control", -1)),
    ("u3", "2024-05-01 10:31", "PURCHASE", payload("ios", "variant_a", 8)),
    (None, "2024-05-01 10:00", "PAGE_VIEW", payload("ios", "variant_b")),
)


def test_experiment_results(run):
    expected = [("control", 2, 0, 1, 5, 0.5, 1), ("variant_a", 1, 1, 1, 7, 1, 2)]
    assert run("experiment_bucket_results", bi_raw_events=CLICKS) == to_multiset(
        expected
    )


def test_daily_conversion(run):
    expected = [
        (day("2024-05-01"), "ios", 4, 2, 1, 0, 1, 13, 0.5),
        (day("2024-05-01"), None, 1, 0, 0, 1, 0, -1, 0),
    ]
    assert run("daily_funnel_conversion", bi_raw_events=CLICKS) == to_multiset(expected)


def test_item_sales_parse_only_string_skus_and_integer_quantities(run):
    quantities = ["2", "-1", "2.0", "1e1", '"3"', "2147483648", "null"]
    items = [
        *(f'{{"sku":"P\\u0031","qty":{quantity}}}' for quantity in quantities),
        '{"sku":1,"qty":4}',
        "null",
        "7",
    ]
    payload_json = f'{{"commerce":{{"items":[],"items":[{",".join(items)}]}}}}'
    events = table(
        "user_id event_type event_payload",
        ("u1", "PURCHASE", payload_json),
        ("u2", "REFUND", payload_json),
        ("u3", "PURCHASE", f"{payload_json} trailing"),
        ("u4", "PURCHASE", '{"commerce":{"items":{"sku":"P1","qty":1}}}'),
    )
    products = table(
        "product_id category", ("P1", "Toys"), ("P1", "Books"), (None, "None")
    )
    assert run(
        "clickstream_item_sales", bi_raw_events=events, raw_products=products
    ) == to_multiset(
        [(None, "P1", "Toys", 14, 1, 1, 1), (None, None, None, 6, 4, 4, 1)]
    )


def test_cohort_retention(run):
    signups = table(
        "customer_id signup_date",
        ("C1", "2023-12-31"),
        ("C1", "2024-01-05"),
        ("C2", "2023-12-01"),
    )
    orders = table(
        "customer_id order_date total_amount",
        ("C1", "2023-11-30", 1),
        ("C1", "2023-12-01", None),
        *[("C1", "2024-02-01", 5)] * 2,
        ("C2", "2024-02-29", 1),
    )
    assert run(
        "signup_cohort_retention", raw_customers=signups, raw_orders=orders
    ) == to_multiset(
        [(day("2023-12-01"), 0, 2, 1, 0.5, None), (day("2023-12-01"), 2, 2, 2, 1, 11)]
    )


REVENUE_INPUTS = {
    "bi_orders": table(
        "customer_id order_ts order_amount currency_code",
        ("C1", "2024-01-01", 1000, "EUR"),
        ("C1", "2024-01-07", 2000, "EUR"),
        ("C1", "2024-01-08", -6001, "EUR"),
        ("C1", "2024-03-01", None, "EUR"),
    ),
    "bi_fx_rates": table(
        "currency_code rate_date rate_to_usd",
        ("EUR", "2024-01-07", 2),
        ("EUR", "2024-01-07", 3),
    ),
}


def test_rolling_revenue(run):
    assert run("customer_revenue_rolling_week", **REVENUE_INPUTS) == to_multiset(
        [
            ("C1", day("2024-01-01"), 1000, 1000, 11000),
            ("C1", day("2024-01-07"), 10000, 11000, 4999),
            ("C1", day("2024-01-08"), -6001, 3999, 3999),
            ("C1", day("2024-03-01"), 0, 0, -6001),
        ]
    )


def test_loyalty_tiers_can_be_skipped_and_downgraded(run):
    assert run("loyalty_tier_changes", **REVENUE_INPUTS) == to_multiset(
        [
            ("C1", day("2024-01-01"), "BRONZE", "SILVER", 1000),
            ("C1", day("2024-01-07"), "SILVER", "PLATINUM", 11000),
            ("C1", day("2024-01-08"), "PLATINUM", "SILVER", 4999),
        ]
    )


def test_rate_distortion(run):
    expected = (
        day("2024-01-01"),
        "EUR",
        3,
        1,
        2,
        6000 - 18003,
        (10000 - 6000) + (18003 - 6001),
    )
    assert run("revenue_rate_distortion", **REVENUE_INPUTS) == to_multiset([expected])


ORDER_STATUS_UPDATES = table(
    "order_id order_status updated_at order_ts",
    ("a", "OPEN", "2024-05-01 00:00", "2024-05-01"),
    ("a", "OPEN", "2024-05-02 02:00", "2024-05-01"),
    ("a", "CANCELLED", "2024-05-04 00:00", "2024-05-01"),
    ("a", "SHIPPED", "2024-05-04 00:00", "2024-05-01"),
    ("b", "OPEN", "2024-05-01 02:00", "2024-05-01"),
    ("b", "SHIPPED", "2024-05-02 02:00:00.9", "2024-05-01"),
    ("b", None, "2024-05-09 00:00", "2024-05-01"),
)


def test_status_transitions(run):
    expected = ("OPEN", "SHIPPED", 2, 2, 172_800, 86_400, 259_200)
    assert run(
        "order_status_transitions", src_orders=ORDER_STATUS_UPDATES
    ) == to_multiset([expected])


def test_daily_backlog_sums_to_cumulative_order_count(run):
    expected = [
        (1, "OPEN", 2, 0, 2),
        (2, "OPEN", 0, 1, 1),
        (3, "OPEN", 0, 0, 1),
        (4, "OPEN", 0, 1, 0),
    ]
    expected += [
        (2, "SHIPPED", 1, 0, 1),
        (3, "SHIPPED", 0, 0, 1),
        (4, "SHIPPED", 1, 0, 2),
    ]
    assert run("order_status_backlog", src_orders=ORDER_STATUS_UPDATES) == to_multiset(
        (date(2024, 5, row[0]), *row[1:]) for row in expected
    )


def test_snapshot_shortfall(run):
    assert run(
        "orders_snapshot_shortfall", src_orders=ORDER_STATUS_UPDATES
    ) == to_multiset([(day("2024-05-01"), 1, 2, 6, 7)])


def test_source_lists(run):
    events = table(
        "customer_id source event_date",
        ("C1", "ad", None),
        ("C1", "mail", "2024-01-03"),
        ("C1", "mail", "2024-01-01"),
        ("C1", "Web", "2024-01-02"),
        ("C1", "", "2024-01-02"),
        ("C2", None, "2024-01-01"),
    )
    assert run("customer_source_lists", raw_events=events) == to_multiset(
        [("C1", "mail||Web|ad", 4), ("C2", None, 0)]
    )
