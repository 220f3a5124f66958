"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node
min aggregation and an equi-join, so a node's adjacency list is never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.skew import aggregate_for_skew_join
from marketloom.session import checkpoint_to_storage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected two-column ``edges`` with the minimum node ID in its component.

    Returns ``node`` and ``component`` for every node except the minimum node of each component.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = oriented_edges.filter("high > low").distinct()
    while not _is_star_forest(edges):
        edges = checkpoint_to_storage(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relinked_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(_min_neighbours(edges), "high")
        .select(relinked_node, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "high", F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.expr("any(end = 'high') AS has_lower")
    )
    return degrees.filter("has_lower AND degree > 1").isEmpty()
