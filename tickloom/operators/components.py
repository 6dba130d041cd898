"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import lookup_join
from tickloom.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each connected ``node`` to the smallest node in its ``component``. These root nodes have no row of their own.

    ``edge_list`` has two columns of the same orderable type. Uses the alternating large-star and small-star algorithm
    of Kiveris et al. (2014): edges are reconnected to successively smaller nodes until every component is a star. The
    number of edges never grows, and a chain of any length converges in a logarithmic number of iterations.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    while True:
        edges = materialize(edges.filter("high <> low").distinct(), "links")
        num_edges, num_unconverged = _convergence_stats(edges)
        if not num_unconverged:
            return edges.toDF("node", "component")
        edges = _small_star(
            materialize(_large_star(edges, num_edges), "links"), num_edges
        )


def _large_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    min_nodes = (
        neighbours.groupBy("node")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("node", "low")
    )
    return lookup_join(edges, min_nodes, "low", num_edges).select(
        "high", F.col("least").alias("low")
    )


def _small_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup_join(edges, min_nodes, "high", num_edges).select(
        new_high.alias("high"), F.col("least").alias("low")
    )


def _convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Count the edges, and the nodes that have a smaller neighbour but are not a leaf of a star."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("parents"), F.count("*").alias("degree")
    )
    return nodes.agg(
        F.sum("parents"), F.count_if(F.expr("parents > 0 AND degree > 1"))
    ).first()
