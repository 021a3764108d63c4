"""Tests that sliced windows match native Spark windows and split hot keys."""

import random
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.operators import windows
from martwright.operators.asof import asof_join
from martwright.operators.cuts import pack_cut_points, with_bucket_index
from martwright.operators.ranking import (
    compute_lower_medians,
    ntile_from_position,
    filter_top_ranks,
    with_rank_by_count,
)
from martwright.operators.windows import SLICE, SlicedWindow, nulls_last
from tests.support import to_multiset, column, final_plan, frame


def make_skewed_rows(hot_key, copies=0):
    rng = random.Random(3)
    keys = [hot_key] * 4 + ["a", "b", "c", "d", "", "e", "f", "g"]
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, *range(80)]),
            rng.choice([None, None, -2, 1, 5]),
        )
        for _ in range(600)
    ]
    return rows + [(hot_key, 40, 1)] * copies


@pytest.mark.parametrize(
    ("keys", "hot_key", "copies"),
    [(["key"], "hot", 0), (["key"], None, 300), ([], "hot", 0), ([], "hot", 300)],
)
def test_sliced_functions_match_native_windows(
    spark, tiny_slices, keys, hot_key, copies
):
    df = frame(
        spark, make_skewed_rows(hot_key, copies), "key string, time int, value int"
    )
    order_by = ["time", *nulls_last("value"), "key"]
    sliced = SlicedWindow(df, keys, order_by)
    actual = sliced.add(
        sliced.rows,
        number=windows.row_number(),
        total=windows.running_sum("value"),
        previous=windows.lag("value"),
        following=windows.lead("value"),
        first=windows.first_non_null("value"),
        last=windows.last_non_null("value"),
    )

    native_window = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative_window = native_window.rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select(
        "*",
        F.row_number().over(native_window),
        F.sum("value").over(cumulative_window),
        F.lag("value").over(native_window),
        F.lead("value").over(native_window),
        F.first("value", ignorenulls=True).over(cumulative_window),
        F.last("value", ignorenulls=True).over(cumulative_window),
    )
    assert to_multiset(actual.drop(SLICE)) == to_multiset(expected)
    assert (
        max(column(sliced.rows.groupBy(*keys, SLICE).count(), "count"))
        < df.count() / 10
    )


def test_unskewed_keys_are_not_sliced(spark, tiny_slices):
    df = spark.range(5000).selectExpr("id div 5 AS key", "id AS time")
    sliced = SlicedWindow(df, ["key"], ["time"])
    assert not sliced.is_cut
    assert "Join" not in final_plan(
        sliced.add(sliced.rows, number=windows.row_number())
    )


def test_chained_functions_share_one_shuffle_and_sort(spark, tiny_slices):
    sliced = SlicedWindow(
        spark.range(500).selectExpr("least(id, 100) AS key", "id AS time"),
        ["key"],
        ["time"],
    )
    lagged_df = sliced.add(sliced.rows, previous=windows.lag("time"))
    plan = final_plan(sliced.add(lagged_df, total=windows.running_sum("previous")))
    assert sliced.is_cut
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)


def test_bucket_index_counts_cut_points_strictly_below_value(spark):
    packed_cuts = (
        spark.range(1)
        .select(pack_cut_points(F.lit(["b", "d", "d", "é", "😀"])))
        .first()[0]
    )
    df = frame(
        spark,
        [(None,), ("a",), ("b",), ("c",), ("e",), ("～",), ("😀!",)],
        "value string",
    )
    assert column(
        with_bucket_index(df, "below", F.col("value"), packed_cuts), "below"
    ) == [0, 0, 0, 1, 3, 4, 5]


@pytest.mark.parametrize("row_count", [1, 3, 4, 6, 11])
def test_ntile_from_position_matches_native_ntile(spark, row_count):
    df = spark.range(1, row_count + 1)
    tiles_df = df.select(
        ntile_from_position(F.col("id"), row_count, 4),
        F.ntile(4).over(Window.orderBy("id")),
    )
    assert all(actual == expected for actual, expected in tiles_df.collect())


def test_rank_by_count_leaves_gaps_for_excluded_rows(spark):
    population_df = frame(spark, [(9,), (9,), (4,), (4,), (1,)], "orders int")
    ranked_df = with_rank_by_count(
        population_df.filter("orders < 9"), population_df, "orders", "rank"
    )
    assert to_multiset(ranked_df) == to_multiset([(4, 3), (4, 3), (1, 5)])


def test_filter_top_ranks_keeps_ties_and_limits_before_shuffle(spark):
    df = frame(
        spark, [("a", value) for value in (50, 50, 40, 30, 20)], "key string, value int"
    )
    top_df = filter_top_ranks(df, ["key"], F.desc("value"), 3, "rank")
    assert to_multiset(top_df.drop("key")) == to_multiset(
        [(50, 1), (50, 1), (40, 2), (30, 3)]
    )
    assert ", 3, Partial" in final_plan(top_df)


def test_lower_medians_are_exact(spark, tiny_slices):
    rows = [
        (key, time)
        for key, time, _ in make_skewed_rows("hot", copies=50)
        if time is not None
    ]
    medians_df = compute_lower_medians(
        frame(spark, rows, "key string, value int"), ["key"], "value", "median"
    )
    assert dict(medians_df.collect()) == {
        key: median_low(v for k, v in rows if k == key) for key, _ in rows
    }


def test_asof_join_matches_brute_force_search(spark, tiny_slices):
    left = [(key, time) for key, time, _ in make_skewed_rows("hot", copies=100)] + [
        (None, 5)
    ]
    right = [(key, time, number) for number, (key, time) in enumerate(left[::3])] + [
        (None, 1, -1)
    ]

    def find_latest_match(key, time):
        candidates = [
            (t, n)
            for k, t, n in right
            if None not in (k, t, time) and k == key and t <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = asof_join(
        frame(spark, left, "key string, time int"),
        frame(spark, right, "key string, since int, number int"),
        ["key"],
        "time",
        "since",
        tiebreak=["number"],
    )
    assert to_multiset(joined_df) == to_multiset(
        [(*row, *find_latest_match(*row)) for row in left]
    )
