"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    struct,
    when,
)

from riskloom.operators.joins import join_aggregate
from riskloom.runtime import checkpoint_with_metrics, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` has two columns of the same orderable type. Edges are undirected; duplicates, self-loops
    and edges with a null endpoint are ignored. The iteration count grows roughly logarithmically with
    the longest path. Neighbours are only aggregated to their minimum, so there is no limit on node degree.
    """
    endpoints = edges.toDF("one", "other")
    oriented_edges = endpoints.filter(col("one") != col("other")).select(
        greatest("one", "other").alias("child"), least("one", "other").alias("parent")
    )
    while True:
        # A materialized table has accurate size statistics, whereas a checkpoint inherits ever-growing estimates.
        oriented_edges = materialize(oriented_edges.distinct())
        min_neighbours, n_unconverged = _find_min_neighbours(oriented_edges)
        if not n_unconverged:
            return min_neighbours
        oriented_edges = _small_star(_large_star(oriented_edges, min_neighbours))


def _find_min_neighbours(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the minimum of each node and its neighbours, and the number of nodes not yet part of a star."""
    both_directions = array(
        struct(col("child").alias("node"), col("parent").alias("neighbour")),
        struct(col("parent").alias("node"), col("child").alias("neighbour")),
    )
    nodes = (
        edges.select(inline(both_directions))
        .groupBy("node")
        .agg(
            least("node", F.min("neighbour")).alias("component"),
            count("*").alias("degree"),
        )
    )
    is_unconverged = (col("component") < col("node")) & (col("degree") > 1)
    nodes, (n_unconverged,) = checkpoint_with_metrics(nodes, count_if(is_unconverged))
    return nodes.drop("degree"), n_unconverged


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(min_neighbours.withColumnRenamed("node", "parent"), "parent")
    return joined.select("child", col("component").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("lowest"))
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    return join_aggregate(edges, min_parents, "child").select(
        new_child.alias("child"), col("lowest").alias("parent")
    )
