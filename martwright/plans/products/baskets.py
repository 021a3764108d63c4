"""Market basket analysis: products frequently bought together."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.jobs import job
from martwright.operators.joins import prepare_for_skew_join, hint_sort_merge_join
from martwright.session import smaller_tasks
from martwright.sources.inputs import read_input
from martwright.sources.scratch import materialize

PAIR_COLUMNS = ("product_id", "companion_id")
MAX_PAIRED_BASKET_SIZE = 500


def find_top_companions(
    baskets: DataFrame,
    top: int,
    largest_paired: int = MAX_PAIRED_BASKET_SIZE,
    with_totals: bool = False,
) -> DataFrame:
    """Return each product's exact `top` companions from (order_id, product_id) rows, which may contain duplicates.

    Pairs are enumerated only for baskets of up to `largest_paired` products. Products that appear in the same set
    of larger baskets form an equivalence class, and co-occurrences in those baskets are counted per pair of classes.
    Members of a class tie, so only those with the lowest ids can rank without also sharing a small basket with
    the product.

    `with_totals` adds the counts `product_baskets`, `companion_baskets` and `all_baskets`.
    """
    line_counts = materialize(baskets.groupBy("order_id").count())
    pairs = _build_candidate_pairs(baskets, line_counts, top, largest_paired)
    # Each shuffled pair is ranked in both directions, so it expands to two rows in the task that reads it.
    with smaller_tasks(baskets.sparkSession, factor=2):
        ranked_pairs = materialize(_rank_pairs(pairs, top))
    companions = ranked_pairs.filter("companion_rank > 0")
    if not with_totals:
        return companions.drop("product_baskets")
    basket_counts = prepare_for_skew_join(
        ranked_pairs.groupBy("product_id").max("product_baskets")
    )
    # Both sides of the join grow with the product catalogue, so neither is broadcast.
    companions = companions.join(
        hint_sort_merge_join(basket_counts.toDF("companion_id", "companion_baskets")),
        "companion_id",
    )
    return companions.withColumn(
        "all_baskets", F.lit(line_counts.count()).cast("bigint")
    )


@job
def products_bought_together(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the `top` products most often bought with each product, with confidence and lift.

    A basket is the set of distinct products with a positive quantity in an order. Ties are broken by lowest id.
    """
    lines = read_input(spark, data_dir, "raw_order_items").filter("quantity > 0")
    baskets = lines.select("order_id", "product_id").dropna()
    confidence = F.col("baskets_together") / F.col("product_baskets")
    lift = confidence * F.col("all_baskets") / F.col("companion_baskets")
    return find_top_companions(baskets, top, with_totals=True).select(
        *PAIR_COLUMNS,
        "companion_rank",
        "baskets_together",
        "product_baskets",
        "companion_baskets",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _build_candidate_pairs(
    lines: DataFrame, line_counts: DataFrame, top: int, largest_paired: int
) -> DataFrame:
    """Compute `baskets_together` for every pair that could rank in the `top`, and for each product's self-pair."""
    exceeds_limit = F.col("count") > largest_paired
    long_orders = materialize(line_counts.filter(exceeds_limit))
    if long_orders.isEmpty():
        return _count_all_pairs(lines)
    # An order with many lines may still have few distinct products.
    long_order_lines = materialize(
        lines.join(long_orders, "order_id", "left_semi").distinct()
    )
    large_baskets = materialize(
        long_order_lines.groupBy("order_id").count().filter(exceeds_limit)
    )
    short_order_lines = lines.join(long_orders, "order_id", "left_anti")
    pairs = _count_all_pairs(
        short_order_lines.unionByName(
            long_order_lines.join(large_baskets, "order_id", "left_anti")
        )
    )
    if not large_baskets.isEmpty():
        pairs = _with_large_baskets(
            pairs, long_order_lines.join(large_baskets, "order_id", "left_semi"), top
        )
    return pairs


def _count_all_pairs(lines: DataFrame) -> DataFrame:
    """Count product pairs in small baskets. Each pair is shuffled once, then expanded to both directions."""
    pair_counts = (
        # Raw lines are cheaper to shuffle than the sets produced by partial aggregation.
        lines.repartition("order_id")
        .groupBy("order_id")
        .agg(F.collect_set("product_id").alias("products"))
        .select(F.explode("products").alias("low"), "products")
        .select("low", F.explode("products").alias("high"))
        .filter("low <= high")
        .groupBy("low", "high")
        .agg(F.count("*").alias("baskets_together"))
    )
    directed_pairs = pair_counts.withColumn(
        "product_id", F.explode(F.array_distinct(F.array("low", "high")))
    )
    companion_id = F.when(F.col("product_id") == F.col("low"), F.col("high")).otherwise(
        F.col("low")
    )
    return directed_pairs.select(
        "product_id", companion_id.alias("companion_id"), "baskets_together"
    )


def _rank_pairs(pairs: DataFrame, top: int) -> DataFrame:
    """Return the `top` pairs per product, plus its self-pair at rank 0, which holds its total basket count."""
    product_window = Window.partitionBy("product_id")
    rank_window = product_window.orderBy(
        F.expr("product_id <> companion_id"), F.desc("baskets_together"), "companion_id"
    )
    return (
        pairs.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top + 1)
        .withColumn("companion_rank", F.col("place") - 1)
        .withColumn("product_baskets", F.max("baskets_together").over(product_window))
        .drop("place")
    )


def _with_large_baskets(
    pairs: DataFrame, large_basket_lines: DataFrame, top: int
) -> DataFrame:
    """Add large-basket co-occurrences to the counts in `pairs`, and include pairs that could rank on those alone."""
    product_orders = large_basket_lines.groupBy("product_id").agg(
        F.sort_array(F.collect_list("order_id")).alias("orders")
    )
    members = materialize(
        product_orders.withColumn("own", F.sha2(F.to_json("orders"), 256))
    )
    ranked_members = members.withColumn(
        "place", F.row_number().over(Window.partitionBy("own").orderBy("product_id"))
    )
    class_orders = ranked_members.filter("place = 1").select(
        "own", F.explode("orders").alias("order_id")
    )
    overlaps = materialize(
        class_orders.join(class_orders.toDF("other", "order_id"), "order_id")
        .groupBy("own", "other")
        .count()
    )

    class_lookup = members.select("product_id", "own")
    top_members = (
        ranked_members.filter(F.col("place") <= top + 1)
        .select("product_id", "own")
        .toDF("companion_id", "other")
    )
    large_basket_pairs = class_lookup.join(
        overlaps.join(top_members, "other"), "own"
    ).withColumnRenamed("count", "baskets_together")
    updated_pairs = (
        pairs.join(class_lookup, "product_id", "left")
        .join(class_lookup.toDF("companion_id", "other"), "companion_id", "left")
        .join(overlaps, ["own", "other"], "left")
        .withColumn(
            "baskets_together",
            F.col("baskets_together") + F.coalesce("count", F.lit(0)),
        )
    )
    self_pairs = members.select(
        "product_id", F.col("product_id").alias("companion_id"), F.size("orders")
    )
    candidates = (
        updated_pairs.select(*pairs.columns)
        .union(large_basket_pairs.select(*pairs.columns))
        .union(self_pairs)
    )
    return candidates.groupBy(*PAIR_COLUMNS).agg(
        F.max("baskets_together").alias("baskets_together")
    )
