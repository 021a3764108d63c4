"""Boundary tests for casts, dates, labels and partition rules."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, VarcharType

from martwright.functions.casts import cast_to_declared_type, convert_text
from martwright.functions.dates import ceil_to_date, to_epoch_minutes, subtract_months
from martwright.functions.labels import loyalty_tier, spend_segment
from martwright.functions.partitions import (
    list_partition,
    period_partition,
    range_partition,
)
from tests.support import at, column, frame

# Synthetic export values, some deliberately corrupt, as (input text, expected value, expected outcome).
CONVERSION_CASES = {
    DateType(): [
        (" 2024-02-29 ", date(2024, 2, 29), "intact"),
        ("03/09/2024", date(2024, 3, 9), "intact"),
        ("2024-03-09 23:59:59", date(2024, 3, 9), "intact"),
        ("2024-03-09 24:00:00", None, "malformed"),
        ("2023-02-29", None, "malformed"),
        ("0000-01-01", None, "malformed"),
        ("2024-3-9", None, "malformed"),
        ("2024-03-09\n", None, "malformed"),
        ("  ", None, "missing"),
    ],
    DecimalType(10, 2): [
        ("-0.005", Decimal("-0.01"), "rounded"),
        ("1.500000000", Decimal("1.50"), "intact"),
        ("0" * 50 + "1." + "0" * 50 + "1", Decimal("1.00"), "rounded"),
        ("99999999.995", None, "overflowed"),
        ("9" * 50, None, "overflowed"),
        ("+1", None, "malformed"),
        ("١٢", None, "malformed"),
        (None, None, "missing"),
    ],
    BooleanType(): [
        (" T", True, "intact"),
        ("False", False, "intact"),
        ("yes", None, "malformed"),
    ],
    VarcharType(3): [
        ("😀😀😀", "😀😀😀", "intact"),
        ("abc ", "abc", "too_long"),
        ("", "", "intact"),
    ],
}


@pytest.mark.parametrize("data_type", CONVERSION_CASES, ids=str)
def test_text_conversion(spark, data_type):
    cases = CONVERSION_CASES[data_type]
    value, is_invalid, outcome = convert_text(F.col("text"), data_type)
    texts_df = frame(spark, [case[:1] for case in cases], "text string")
    assert texts_df.select("text", value, outcome).collect() == cases
    invalid_texts = [
        text
        for text, _, outcome in cases
        if outcome in ("malformed", "overflowed", "too_long")
    ]
    assert column(texts_df.filter(is_invalid), "text") == invalid_texts


@pytest.mark.parametrize("text", ["abc", "100000000.00"])
def test_invalid_cast_raises_when_strict_and_returns_null_when_lenient(spark, text):
    assert (
        spark.range(1)
        .select(cast_to_declared_type(F.lit(text), DecimalType(10, 2), lenient=True))
        .first()[0]
        is None
    )
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT|OUT_OF_RANGE"):
        spark.range(1).select(
            cast_to_declared_type(F.lit(text), DecimalType(10, 2))
        ).collect()


def test_subtract_months_clamps_to_month_end():
    assert subtract_months(at("2024-05-31 12:00"), 3) == at("2024-02-29 12:00")
    assert subtract_months(at("2024-01-31"), 2) == at("2023-11-30")


def test_ceil_to_date_rounds_up_except_at_midnight():
    assert ceil_to_date(at("2024-02-29")) == date(2024, 2, 29)
    assert ceil_to_date(at("2024-02-29 00:00:00.000001")) == date(2024, 3, 1)


def test_epoch_minutes_are_floored_before_and_after_1970(spark):
    timestamps = [
        (at("1969-12-31 23:59:59.999999"),),
        (at("1970-01-01 00:00:59"),),
        (at("1970-01-01 00:01"),),
    ]
    assert column(
        frame(spark, timestamps, "time timestamp_ntz"), to_epoch_minutes("time")
    ) == [-1, 0, 1]


def test_loyalty_tier_thresholds_are_inclusive(spark):
    revenue_df = frame(
        spark, [(None,), (999.99,), (1000.0,), (5000.0,), (10000.0,)], "usd double"
    )
    assert column(revenue_df, loyalty_tier(F.col("usd"))) == [
        "BRONZE",
        "BRONZE",
        "SILVER",
        "GOLD",
        "PLATINUM",
    ]


def test_spend_segments(spark):
    customers_df = frame(
        spark, [(1, 10), (1, 9), (2, 10), (3, 5), (4, 4)], "quartile int, orders int"
    )
    segments = column(customers_df, spend_segment(F.col("quartile"), F.col("orders")))
    assert segments == ["VIP", "High Value", "High Value", "Regular", "Standard"]


def test_range_partitions_are_half_open_with_default_fallback(spark):
    values_df = frame(spark, [(None,), (-1,), (0,), (4,), (5,), (10,)], "value int")
    assert column(values_df, range_partition("value", [0, 5, 10])) == [
        "default",
        "default",
        "0",
        "0",
        "5",
        "default",
    ]


@pytest.mark.parametrize(
    ("rule", "definition"),
    [
        (range_partition, [5]),
        (range_partition, [5, 5]),
        (list_partition, {"north": ["SE", "DE"], "west": ["DE"]}),
        (list_partition, {"default": ["SE"]}),
        (period_partition, "fortnight"),
    ],
)
def test_rejects_invalid_partition_rules(spark, rule, definition):
    with pytest.raises(ValueError):
        rule("value", definition)
