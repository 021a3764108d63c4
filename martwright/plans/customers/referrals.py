"""Multi-level customer referral hierarchies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs import job
from martwright.operators.hierarchy import (
    find_roots,
    deduplicate_parents,
    aggregate_subtrees,
)
from martwright.sources.inputs import read_input
from martwright.sources.scratch import materialize


@job
def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root referrer of every member of the referral programme.

    If a member has multiple referrers, the lowest id is used. Root and depth are null if the chain reaches a cycle.
    """
    return find_roots(_read_referral_edges(spark, data_dir)).select(
        F.col("member").alias("customer_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        F.col("root").isNull().alias("reaches_cycle"),
    )


@job
def referral_downline_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, depth and total spend of each referrer's downline.

    Members whose referral chain reaches a cycle are excluded because they have no root.
    """
    spend = (
        read_input(spark, data_dir, "raw_orders")
        .groupBy(F.col("customer_id").alias("member"))
        .agg(F.sum("total_amount").alias("own_spend"))
    )
    members = materialize(
        _read_referral_edges(spark, data_dir)
        .join(spend, "member", "left")
        .fillna(0, "own_spend")
    )
    referral_counts = members.groupBy(F.col("parent").alias("member")).agg(
        F.count("*").alias("direct_referrals")
    )
    return (
        aggregate_subtrees(members, "own_spend")
        .join(members, "member")
        .join(referral_counts, "member", "left")
        .select(
            F.col("member").alias("customer_id"),
            "own_spend",
            F.coalesce("direct_referrals", F.lit(0)).alias("direct_referrals"),
            (F.col("size") - 1).alias("downline_size"),
            F.col("levels").cast("int").alias("downline_levels"),
            (F.col("total") - F.col("own_spend"))
            .cast("decimal(30,2)")
            .alias("downline_spend"),
        )
    )


def _read_referral_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_parents(
        read_input(spark, data_dir, "customer_referrals"), "customer_id", "referrer_id"
    )
