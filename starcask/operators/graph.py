"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter,
and no step collects a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcask.operators.joins import lookup
from starcask.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Root nodes do not get a row of their own.
    """
    node_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    oriented_edges = materialize(oriented_edges.filter("high > low").distinct())
    while not _has_converged(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges, _min_neighbours(edges), "high")
        .select(source_node.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    return (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            F.count("*").alias("links"),
            F.bool_or(F.col("end") == "high").alias("has_lower"),
        )
        .filter("has_lower AND links > 1")
        .isEmpty()
    )
