"""Window functions that stay parallel under key skew.

Spark sorts all rows of a window partition in one task. `SlicedWindow` splits the ordered rows of each
hot key into slices, evaluates the functions per slice, and adjusts the results using a small table of
carry-over values from the key's other slices. Other keys are not split, and all rows share one shuffle.
Cut points are sampled, which affects only load balancing: results are always exact.

    window = SlicedWindow(events_df, keys=["user_id"], order_by=["event_ts", *nulls_last("event_id")])
    numbered_df = window.add(window.rows, position=row_number(), previous_ts=lag("event_ts"))
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.operators.cuts import pack_cut_points, with_bucket_index
from martwright.session import get_shuffle_partitions
from martwright.sources.scratch import materialize

SLICE = "_slice"

MIN_SLICE_ROWS_SETTING = "spark.martwright.window.minSliceRows"
MIN_SLICE_ROWS = 50_000
MAX_SLICES = 16_384
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into per-slice and cross-slice steps.

    within: evaluates the function over the ordered rows of one slice.
    summary: aggregates a slice, given its sort key expression.
    across: computes a slice's carry-over value, given the slice summaries and a window that orders them.
    combine: merges the `within` and `across` results into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _to_column(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: str | Column) -> WindowFunction:
    """Return the cumulative sum through the current row; null until the first non-null value."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.sum(value),
        across=lambda slice_sum, window: F.sum(slice_sum).over(
            _preceding_frame(window)
        ),
        combine=lambda within, across: F.coalesce(within + across, within, across),
    )


def row_number() -> WindowFunction:
    """Return the 1-based row number as a bigint, since Spark's 32-bit `row_number` overflows on very large keys."""
    return running_sum(F.lit(1))


def _build_offset_function(
    value: str | Column, offset_fn: Callable, boundary_fn: Callable
) -> WindowFunction:
    # Wrap the value in a struct to distinguish a null in the adjacent row from having no adjacent row.
    wrapped = F.struct(_to_column(value).alias("value"))
    return WindowFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_fn(wrapped, sort_key),
        across=lambda boundary_value, window: offset_fn(boundary_value).over(window),
        combine=lambda within, across: F.coalesce(within, across)["value"],
    )


def lag(value: str | Column) -> WindowFunction:
    """Return the value from the previous row."""
    return _build_offset_function(value, F.lag, F.max_by)


def lead(value: str | Column) -> WindowFunction:
    """Return the value from the next row."""
    return _build_offset_function(value, F.lead, F.min_by)


def first_non_null(value: str | Column) -> WindowFunction:
    """Return the first non-null value up to and including the current row."""
    return WindowFunction(
        within=lambda window: F.first_value(value, True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: F.min_by(
            value, F.when(_to_column(value).isNotNull(), sort_key)
        ),
        across=lambda slice_first, window: F.first_value(slice_first, True).over(
            _preceding_frame(window)
        ),
        combine=lambda within, across: F.coalesce(across, within),
    )


def last_non_null(value: str | Column) -> WindowFunction:
    """Return the last non-null value up to and including the current row."""
    return WindowFunction(
        within=lambda window: F.last_value(value, True).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.max_by(
            value, F.when(_to_column(value).isNotNull(), sort_key)
        ),
        across=lambda slice_last, window: F.last_value(slice_last, True).over(
            _preceding_frame(window)
        ),
        combine=F.coalesce,
    )


def nulls_last(*columns: str | Column) -> list[Column]:
    """Build sort expressions that order each column ascending with nulls last."""
    return [
        expr
        for column in map(_to_column, columns)
        for expr in (column.isNull(), column)
    ]


class SlicedWindow:
    """A skew-tolerant ordered window, partitioned by `keys` or spanning the whole table if there are none.

    Sorting is ascending with nulls first. Rows that tie on every sort expression must be interchangeable
    for the functions applied. The constructor counts and samples `df`, so pass a scan or a materialized
    table rather than the result of a shuffle.

    `self.rows` is the input with a slice column added. Pass it, or any derived DataFrame that keeps the
    key, sort and slice columns, to `add`: chained calls reuse the shuffle and the sort.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
    ):
        self.keys = list(keys)
        self.order = [_to_column(expr) for expr in order_by]
        self._key_hash = F.xxhash64(F.lit(0), *self.keys)
        self._terms = [
            expr.alias(f"term_{index}") for index, expr in enumerate(self.order)
        ]
        self.row_count = df.count()

        slice_plan = self._sample_cuts(df)
        self.is_cut = bool(slice_plan and slice_plan.cuts.size)
        if not self.is_cut:
            self.rows = df.withColumn(SLICE, F.lit(0))
        elif slice_plan.cuts_ties:
            # Splitting tied rows requires a random salt. Materialize it so that every pass sees the same values.
            salted_df = materialize(df.withColumn("_draw", F.rand()))
            self.rows = self._with_slice(salted_df, slice_plan, F.col("_draw")).drop(
                "_draw"
            )
        else:
            self.rows = self._with_slice(df, slice_plan, F.lit(0.0))
        self._is_hot = self._key_hash.isin(slice_plan.hot_keys) if self.is_cut else None

    def add(self, df: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add one column for each named window function."""
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)
        within = {name: f"_within_{name}" for name in functions}
        across = {name: f"_across_{name}" for name in functions}
        result_df = df.withColumns(
            {within[name]: fn.within(slice_window) for name, fn in functions.items()}
        )
        if self.is_cut:
            carryover_df = self._carried(
                df, {across[name]: fn for name, fn in functions.items()}
            )
            join_conditions = [
                F.col(name).eqNullSafe(F.col(f"_of_{name}"))
                for name in (*self.keys, SLICE)
            ]
            # Safe to broadcast: there is one row per slice of a hot key, so at most 2 * MAX_SLICES rows.
            result_df = result_df.join(
                F.broadcast(materialize(carryover_df)), join_conditions, "left"
            )
        else:
            result_df = result_df.withColumns(
                dict.fromkeys(across.values(), F.lit(None))
            )
        outputs = (
            fn.combine(F.col(within[name]), F.col(across[name])).alias(name)
            for name, fn in functions.items()
        )
        return result_df.select(*df.columns, *outputs)

    def _carried(
        self, df: DataFrame, functions: dict[str, WindowFunction]
    ) -> DataFrame:
        summaries_df = (
            df.filter(self._is_hot)
            .groupBy(*self.keys, SLICE)
            .agg(
                *(
                    fn.summary(F.struct(*self._terms)).alias(name)
                    for name, fn in functions.items()
                )
            )
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        return summaries_df.select(
            *(F.col(name).alias(f"_of_{name}") for name in (*self.keys, SLICE)),
            *(
                fn.across(F.col(name), cross_slice_window).alias(name)
                for name, fn in functions.items()
            ),
        )

    def _place(self, salt: Column) -> Column:
        return F.struct(self._key_hash.alias("key"), *self._terms, salt.alias("lot"))

    def _sample_cuts(self, df: DataFrame) -> Row | None:
        """Split a bounded, sorted sample into equal ranges and keep the cut points that end a single-key range."""
        spark = df.sparkSession
        min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
        if not self.keys:
            # Without partition keys, slices are the only source of parallelism, so lower the threshold.
            min_rows = math.ceil(min_rows / 10)
        num_slices = min(
            self.row_count // min_rows,
            SLICES_PER_TASK * get_shuffle_partitions(spark),
            MAX_SLICES,
        )
        if num_slices < 2:
            return None
        stride = min(SAMPLES_PER_SLICE, self.row_count // num_slices)
        sample_df = df.sample(stride * num_slices / self.row_count, seed=0).select(
            self._place(F.rand(1)).alias("place")
        )
        sort_keys = F.col("places")
        cut_points = F.col("cuts")

        def ends_single_key_range(sort_key: Column, index: Column) -> Column:
            return (index % stride == 0) & (
                sort_key["key"] == F.get(sort_keys, index - stride)["key"]
            )

        distinct_unsalted_points = F.array_distinct(
            F.transform(cut_points, lambda point: point.dropFields("lot"))
        )
        return (
            sample_df.agg(F.sort_array(F.collect_list("place")).alias("places"))
            .select(F.filter(sort_keys, ends_single_key_range).alias("cuts"))
            .select(
                pack_cut_points(cut_points).alias("cuts"),
                F.array_distinct(cut_points["key"]).alias("hot_keys"),
                (F.size(distinct_unsalted_points) < F.size(cut_points)).alias(
                    "cuts_ties"
                ),
            )
            .first()
        )

    def _with_slice(self, df: DataFrame, plan: Row, salt: Column) -> DataFrame:
        return with_bucket_index(
            df,
            SLICE,
            F.when(self._key_hash.isin(plan.hot_keys), self._place(salt)),
            plan.cuts,
        )
