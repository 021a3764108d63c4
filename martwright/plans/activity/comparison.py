"""Pairwise comparison of the activity table variants."""

from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.aggregates import total
from martwright.jobs import job
from martwright.operators.reshape import report
from martwright.plans import REPORT_TS
from martwright.plans.activity.variants import (
    DAYS_VARIANT,
    INSTANT_VARIANT,
    MONTHS_VARIANT,
    ActivityVariant,
    get_activity_since,
)
from martwright.sources.inputs import read_input

COMPARED_VARIANTS = {
    "days": DAYS_VARIANT,
    "instant": INSTANT_VARIANT,
    "months": MONTHS_VARIANT,
}


@job
def activity_variant_comparison(
    spark: SparkSession, data_dir: str, run_ts: datetime = REPORT_TS
) -> DataFrame:
    """Count the rows a consumer would gain or lose by switching to another variant of the activity table.

    Returns one row per pair of variants with common, left-only and right-only row counts, including
    duplicates. Customers and events are joined once over the longest lookback period, with duplicate customer
    rows collapsed into a weight. Each joined row is then projected for every variant that includes it.
    """
    start_date = min(
        variant.first_day(run_ts) for variant in COMPARED_VARIANTS.values()
    )
    customers_df = read_input(spark, data_dir, "raw_customers")
    events_df = read_input(spark, data_dir, "raw_events")
    weighted_customers_df = customers_df.groupBy("customer_id", "name").agg(
        F.count("*").alias("weight")
    )

    def project_variant(variant: ActivityVariant) -> Column:
        # Revenue has the same value in every variant, so compare it in its narrower source type.
        row = F.struct(*variant.columns()).withField("revenue", F.col("revenue"))
        return F.when(F.col("event_date") >= variant.first_day(run_ts), row)

    counts_df = (
        get_activity_since(weighted_customers_df, events_df, start_date, run_ts)
        .select(
            "weight",
            F.posexplode(
                F.array(*map(project_variant, COMPARED_VARIANTS.values()))
            ).alias("variant", "row"),
        )
        .dropna(subset="row")
        .groupBy(
            "row.customer_id",
            "row.name",
            "row.event_type",
            "row.event_date",
            "row.revenue",
            "row.source",
        )
        .agg(
            *(
                total(F.expr(f"if(variant = {index}, weight, 0)")).alias(name)
                for index, name in enumerate(COMPARED_VARIANTS)
            )
        )
    )

    def build_overlap_stats(left: str, right: str) -> dict[str, Column | str]:
        common_count = total(F.least(left, right))
        return {
            "left_variant": left,
            "right_variant": right,
            "common_rows": common_count,
            "left_only_rows": total(left) - common_count,
            "right_only_rows": total(right) - common_count,
        }

    return report(
        counts_df,
        (
            build_overlap_stats(*pair)
            for pair in combinations(sorted(COMPARED_VARIANTS), 2)
        ),
    )
