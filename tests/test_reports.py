"""Hand-computed cases that catch bugs shared by a job and its SQL, plus query plan checks for the main reports."""

from datetime import date
from decimal import Decimal

import pytest

from martwright.plans.activity.variants import (
    DAYS_VARIANT,
    INSTANT_VARIANT,
    MONTHS_VARIANT,
)
from martwright.plans.clickstream.funnel import session_funnel
from martwright.plans.customers.segmentation import customer_segmentation
from martwright.plans.revenue.lifetime import customer_lifetime_revenue
from martwright.sources.inputs import read_input
from tests.support import at, to_multiset, final_plan, write_inputs


def order(customer_id, day, amount, **extra_fields):
    return {
        "customer_id": customer_id,
        "order_ts": at(day),
        "order_amount": amount and Decimal(amount),
        **extra_fields,
    }


def purchase(order_id, customer_id, day, total):
    order_date = date(2024, 1, day)
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": order_date,
        "total_amount": Decimal(total),
    }


def test_activity_variants_have_different_start_dates():
    start_dates = [
        variant.first_day(at("2024-05-31 12:00"))
        for variant in (DAYS_VARIANT, MONTHS_VARIANT, INSTANT_VARIANT)
    ]
    assert start_dates == [date(2024, 3, 2), date(2024, 2, 29), date(2024, 3, 1)]


def test_activity_filters_are_pushed_down(spark, small_dir):
    customers = read_input(spark, small_dir, "raw_customers")
    events = read_input(spark, small_dir, "raw_events")
    plan = final_plan(DAYS_VARIANT.rows(customers, events, at("2024-05-31")))
    assert (
        "GreaterThanOrEqual(event_date,2024-03-02)" in plan and "In(event_type" in plan
    )
    assert "location" not in plan


def test_segmentation_sums_order_total_per_line_and_ranks_before_dropping_single_day_customers(
    spark, tmp_path
):
    input_dir = write_inputs(
        tmp_path,
        raw_customers=[{"customer_id": "C1"}, {"customer_id": "C2"}],
        raw_orders=[
            purchase("a", "C1", 1, 100),
            purchase("b", "C1", 11, 50),
            purchase("c", "C2", 1, 900),
        ],
        raw_order_items=[
            {"order_id": "a", "quantity": quantity} for quantity in (1, 2, 3)
        ],
    )
    [row] = customer_segmentation(spark, input_dir).collect()
    assert (
        row.total_orders,
        row.total_spent,
        row.avg_items_per_order,
        row.monthly_avg_spend,
    ) == (2, 350, 2, 1050)
    assert (row.spend_quartile, row.next_higher_spent, row.customer_segment) == (
        2,
        900,
        "High Value",
    )
    assert (row.order_rank, row.segment_rank) == (1, 1)


def test_segmentation_fails_on_numeric_overflow(spark, tmp_path):
    orders = [purchase("a", "C1", 1, 99_999_999), purchase("b", "C1", 2, 1)]
    with pytest.raises(Exception, match="OUT_OF_RANGE"):
        customer_segmentation(
            spark,
            write_inputs(
                tmp_path, raw_customers=[{"customer_id": "C1"}], raw_orders=orders
            ),
        )


def test_revenue_rules(spark, tmp_path):
    monthly_orders = [
        order("monthly", f"2023-{month:02}-01", "1") for month in range(1, 9)
    ]
    other_orders = [
        order("twice", "2024-01-01", "10", currency_code="EUR"),
        order("free", "2024-01-01", "0"),
    ]
    rate = {
        "currency_code": "EUR",
        "rate_date": date(2024, 1, 1),
        "rate_to_usd": Decimal(2),
    }
    orders = [order(None, "2024-01-01", None), *other_orders, *monthly_orders]
    input_dir = write_inputs(tmp_path, bi_orders=orders, bi_fx_rates=[rate, rate])
    rows = customer_lifetime_revenue(spark, input_dir).collect()
    latest = {row.customer_id: row for row in rows}

    assert [row.customer_id for row in rows] == [
        "free",
        *["monthly"] * 8,
        "twice",
        None,
    ]
    assert (
        latest["monthly"].lifetime_revenue_usd,
        latest["monthly"].rev_7d_rolling_usd,
    ) == (8, 7)
    assert (latest["twice"].revenue_usd, latest["twice"].orders_count) == (40, 2)
    assert (
        latest["free"].risk_of_churn_flag,
        latest[None].risk_of_churn_flag,
        latest[None].revenue_usd,
    ) == (1, 0, None)


def test_session_rules(spark, tmp_path):
    # The payloads are synthetic; the last is intentionally truncated.
    events = [
        (
            "one",
            "10:00:00",
            "PAGE_VIEW",
            '{"device": {"app_version": "1.9"}, "commerce": {"value": 5}}',
        ),
        ("one", "10:30:59", "PAGE_VIEW", '{"device": {"app_version": "1.10"}}'),
        (None, "10:00:59", "ADD_TO_CART", None),
        (None, "10:31:00", "CHECKOUT", '{"commerce": {"value": 5'),
    ]
    rows = [
        {
            "user_id": user_id,
            "event_ts": at(f"2024-05-10 {time}"),
            "event_type": event_type,
            "event_payload": payload,
        }
        for user_id, time, event_type, payload in reversed(events)
    ]
    sessions = session_funnel(spark, write_inputs(tmp_path, bi_raw_events=rows))
    assert sessions.select(
        "user_id", "session_seq", "app_version", "did_checkout", "funnel_stage"
    ).collect() == [
        ("one", 1, "1.9", 0, "PURCHASED"),
        (None, 1, None, 0, "CART_DROP"),
        (None, 2, None, 1, "CHECKOUT_DROP"),
    ]


@pytest.mark.parametrize(
    ("job", "shuffles"), [(session_funnel, 2), (customer_lifetime_revenue, 4)]
)
def test_reports_are_sorted_without_extra_shuffle(
    spark, small_dir, setting, job, shuffles
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = job(spark, small_dir)
    sort_keys = [
        (row[0] is None, row[0], row[1] is None, row[1]) for row in result.collect()
    ]
    plan = final_plan(result)
    assert sort_keys == sorted(sort_keys)
    assert (plan.count("ShuffleQueryStage"), plan.count("rangepartitioning")) == (
        shuffles,
        1,
    )
    assert "SinglePartition" not in plan and "Python" not in plan


def test_results_are_independent_of_session_config(spark, small_dir):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    other_session.conf.set("spark.sql.ansi.enabled", "false")
    assert to_multiset(session_funnel(other_session, small_dir)) == to_multiset(
        session_funnel(spark, small_dir)
    )
