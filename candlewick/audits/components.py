"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path graph
converges in a logarithmic number of iterations, the edge count never grows, and no adjacency list
is collected into a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from candlewick.frames import skew_join
from candlewick.scratch import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's smallest node."""
    endpoint_cols = edge_list.columns
    directed_df = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges = checkpoint(directed_df.filter(col("node") != col("parent")))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    node = explode(array("node", "parent")).alias("node")
    return edges.select(node, col("parent").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints_df = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("edges"), F.max("is_child").alias("child")
    )
    return degrees_df.filter("child = 1 AND edges > 1").isEmpty()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node to its parent's smallest parent, if there is one."""
    grandparents_df = _get_min_parents(edges).withColumnRenamed("node", "parent")
    new_parent = coalesce("least", "parent").alias("parent")
    return skew_join(edges, grandparents_df, ["parent"], "left").select(
        "node", new_parent
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined_df = skew_join(edges, _get_min_parents(edges), ["node"])
    return joined_df.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()
