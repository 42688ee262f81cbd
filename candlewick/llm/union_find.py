"""Distributed union-find over an edge list, using rounds of hooking and pointer jumping.

Based on Shiloach and Vishkin, "An O(log n) Parallel Connectivity Algorithm" (1982). Each round
processes only the edges that still connect different components, and no component is ever grouped
into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, least

from candlewick.frames import BROADCAST_ROWS
from candlewick.scratch import materialize, temporary_folder


def union_find(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to ``root``, its component's minimum.

    Root nodes get no row. Self-loops, duplicate edges and edges with a null endpoint have no effect.
    """
    with temporary_folder(edges_df.sparkSession, "union-find") as scratch_dir:
        edges = materialize(_orient_edges(edges_df), scratch_dir)
        forest = edges.limit(0)
        while num_edges := edges.count():
            # The edge count drops quickly, so coalesce to avoid the overhead of many tiny tasks.
            edges, use_broadcast = (
                edges.coalesce(num_edges // BROADCAST_ROWS + 1),
                num_edges < BROADCAST_ROWS,
            )
            parents = _compress_paths(
                edges.groupBy("node").agg(F.min("root").alias("root")),
                use_broadcast,
                scratch_dir,
            )
            lookup = broadcast(parents) if use_broadcast else parents
            forest = find_roots(forest, "root", lookup).union(parents)
            contracted_edges = find_roots(
                find_roots(edges, "node", lookup), "root", lookup
            )
            edges = materialize(_orient_edges(contracted_edges), scratch_dir)
        return materialize(forest)


def find_roots(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root in ``forest``."""
    pointers = forest.select(col("node").alias("_from"), col("root").alias("_to"))
    joined = df.join(pointers, col(column) == col("_from"), "left")
    return joined.withColumn(column, coalesce("_to", column)).drop("_from", "_to")


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = edges_df.columns
    edges = edges_df.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    return edges.filter(col("node") != col("root"))


def _compress_paths(
    parents: DataFrame, use_broadcast: bool, scratch_dir: str
) -> DataFrame:
    """Apply pointer jumping until every node points directly to its root."""
    parents = materialize(parents, scratch_dir)
    while True:
        lookup = broadcast(parents) if use_broadcast else parents
        grandparents = find_roots(
            parents.withColumn("before", col("root")), "root", lookup
        )
        if grandparents.filter(col("root") != col("before")).isEmpty():
            return parents
        parents = materialize(grandparents.drop("before"), scratch_dir)
