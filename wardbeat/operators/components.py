"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges in a logarithmic
number of iterations even for long chains, never increases the edge count, and never collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, when

from wardbeat.operators.joins import attach, size_in_bytes
from wardbeat.storage import IterationCheckpoint


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have multiple parents or are both child and parent, with their `lowest` parent.

    A star has no such nodes.
    """
    endpoints = edges.select(explode(array("node", "parent")).alias("node"), "parent")
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"), count("*").alias("degree")
    )
    return nodes.where((col("lowest") < col("node")) & (col("degree") > 1)).drop(
        "degree"
    )


def _large_star(
    edges: DataFrame, non_star_nodes: DataFrame, non_star_bytes: int
) -> DataFrame:
    """Replace each edge's parent with that parent's lowest parent. The join may be heavily skewed on parent."""
    joined = attach(
        edges,
        non_star_nodes.withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
        non_star_bytes,
    )
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's lowest parent, and connect its other parents to that one."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return edges.join(min_parents, "node").select(
        child.alias("node"), col("lowest").alias("parent")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's `root`, the smallest node in its component, given edges (node, parent) with node > parent.

    Roots themselves get no row. One aggregation per iteration both tests convergence and finds the parents to replace.
    """
    edge_checkpoint = IterationCheckpoint()
    node_checkpoint = IterationCheckpoint()
    while True:
        edges = edge_checkpoint.advance(edges.distinct())
        non_star_nodes = node_checkpoint.advance(_find_non_star_nodes(edges))
        if not (non_star_bytes := size_in_bytes(non_star_nodes)):
            return edges.withColumnRenamed("parent", "root")
        edges = _small_star(_large_star(edges, non_star_nodes, non_star_bytes))
