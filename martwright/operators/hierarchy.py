"""Traversal of parent-child hierarchies of arbitrary depth.

Both traversals use pointer jumping, so a chain of n members takes about log2(n) iterations and the
transitive closure is never built. Each iteration processes only the unresolved members. If an iteration
resolves none, the remaining members are in a cycle or descend from one.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.sources.scratch import materialize


def deduplicate_parents(edges_df: DataFrame, child: str, parent: str) -> DataFrame:
    """Return one (member, parent) row per non-null ID in the edges, keeping the smallest parent (null for roots)."""
    endpoints = F.array(
        F.struct(F.col(child).alias("member"), F.col(parent).alias("parent")),
        F.struct(F.col(parent).alias("member"), F.lit(None).alias("parent")),
    )
    members_df = edges_df.select(F.inline(endpoints)).dropna(subset="member")
    return members_df.groupBy("member").agg(F.min("parent").alias("parent"))


def find_roots(members_df: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each (member, parent) row. Both are null if its path reaches a cycle."""
    is_root = F.col("parent").isNull()
    paths_df = members_df.select(
        "member",
        F.coalesce("parent", "member").alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("at_root"),
    )
    resolved_dfs, previous_count = [], None
    while True:
        paths_df = materialize(paths_df)
        unresolved_df = paths_df.filter("NOT at_root")
        count = unresolved_df.count()
        all_paths_df = reduce(DataFrame.unionByName, resolved_dfs, paths_df)
        if count in (0, previous_count):
            break
        resolved_dfs.append(paths_df.filter("at_root"))
        previous_count = count
        paths_df = (
            unresolved_df.alias("near")
            .join(
                all_paths_df.alias("far"), F.col("near.ancestor") == F.col("far.member")
            )
            .selectExpr(
                "near.member",
                "far.ancestor",
                "near.depth + far.depth AS depth",
                "far.at_root",
            )
        )
    return all_paths_df.select(
        "member",
        F.when(F.col("at_root"), F.col("ancestor")).alias("root"),
        F.when(F.col("at_root"), F.col("depth")).alias("depth"),
    )


def aggregate_subtrees(members_df: DataFrame, value: str) -> DataFrame:
    """Aggregate the subtree rooted at each (member, parent, value) row, excluding members in cycles.

    `size` is the member count, `levels` is the height in edges, and `total` is the sum of non-null `value`.

    Loop invariant: a member's aggregates cover `span` levels, starting with its own, and `ancestor` is
    `span` edges above it. Propagating the aggregates to that ancestor doubles the levels covered.
    """
    total_type = members_df.agg(F.sum(value)).schema[0].dataType
    agg_exprs = [
        F.sum("size").alias("size"),
        F.max("levels").alias("levels"),
        F.sum("total").cast(total_type).alias("total"),
    ]
    subtrees_df = members_df.select(
        "member",
        F.col("parent").alias("ancestor"),
        F.lit(1).cast("bigint").alias("size"),
        F.lit(0).cast("bigint").alias("levels"),
        F.col(value).cast(total_type).alias("total"),
    )
    resolved_dfs, previous_count, span = [], None, 1
    while True:
        resolved_dfs.append(subtrees_df.filter("ancestor IS NULL"))
        unresolved_df = subtrees_df.filter("ancestor IS NOT NULL")
        count = unresolved_df.count()
        if count in (0, previous_count):
            break
        next_hop_df = (
            unresolved_df.alias("near")
            .join(
                unresolved_df.alias("far"),
                F.col("near.ancestor") == F.col("far.member"),
                "left",
            )
            .select(
                "near.member", "far.ancestor", "near.size", "near.levels", "near.total"
            )
        )
        propagated_df = unresolved_df.selectExpr(
            "ancestor AS member", "size", f"levels + {span} AS levels", "total"
        )
        combined_df = next_hop_df.unionByName(propagated_df, allowMissingColumns=True)
        subtrees_df = materialize(
            combined_df.groupBy("member").agg(
                F.max("ancestor").alias("ancestor"), *agg_exprs
            )
        )
        previous_count, span = count, span * 2
    return reduce(DataFrame.unionByName, resolved_dfs).groupBy("member").agg(*agg_exprs)
