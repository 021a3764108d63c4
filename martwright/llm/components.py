"""Distributed connected components for graphs of any size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tasks import Batches, map_arrow_partitions
from martwright.operators.joins import hint_sort_merge_join
from martwright.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) for each non-root node in the edges (one, other); root is its component's smallest node.

    Each iteration finds local components in evenly sized edge partitions, assigns every node the smallest root
    found for it, and contracts the resulting trees to their roots. The number of nodes with remaining edges at
    least halves every two iterations. Edges are partitioned round-robin, so high-degree nodes and large
    components do not cause skew.
    """
    edges = materialize(
        edges.select(F.col("one").cast("bigint"), F.col("other").cast("bigint"))
    )
    roots = None
    while edge_count := edges.count():
        partitioned_edges = edges.repartition(math.ceil(edge_count / links_per_task))
        local_roots = map_arrow_partitions(
            partitioned_edges, _find_local_components, "node bigint, root bigint"
        )
        merged_roots = _compress_paths(
            materialize(local_roots.groupBy("node").agg(F.min("root").alias("root")))
        )
        roots = (
            merged_roots
            if roots is None
            else materialize(compose_root_mappings(roots, merged_roots))
        )
        contracted_edges = at_root(
            at_root(edges, "one", merged_roots), "other", merged_roots
        )
        edges = materialize(
            contracted_edges.filter(F.col("one") != F.col("other")).distinct()
        )
    return edges.toDF("node", "root") if roots is None else roots


def at_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their roots."""
    joined_df = df.join(
        hint_sort_merge_join(roots.toDF("_node", "_root")),
        F.col(column) == F.col("_node"),
        "left",
    )
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop(
        "_node", "_root"
    )


def compose_root_mappings(roots: DataFrame, merged_roots: DataFrame) -> DataFrame:
    """Return the full node-to-root mapping after applying `merged_roots` to `roots`."""
    return at_root(roots, "root", merged_roots).unionByName(merged_roots)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest directly at its root, using pointer jumping to halve path lengths."""
    while not parents.join(
        hint_sort_merge_join(parents.select(F.col("node").alias("root"))),
        "root",
        "left_semi",
    ).isEmpty():
        parents = materialize(at_root(parents, "root", parents))
    return parents


def _find_local_components(batches: Batches) -> Batches:
    """Find the connected components of one partition's edges."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays).ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[root] != nodes
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root][is_non_root]}
    )
