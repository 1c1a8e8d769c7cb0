"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from txnrisk.operators.lookup import Lookup
from txnrisk.session import stored


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list (``node``, ``other``) to its ``component``, the smallest reachable node.

    The smallest node of each component is omitted from the result. Each step is a partial min aggregation
    and a join that salts skewed nodes, and never increases the edge count. The edges are materialized after
    each pair of steps.
    """
    oriented_edges = edges_df.select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )
    edges = stored(oriented_edges.where("high != low").distinct(), "links")
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges.toDF("node", "component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return (
        Lookup(min_neighbours, ["low"])
        .join(edges)
        .select("high", coalesce("smallest", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = Lookup(
        edges.groupBy("high").agg(F.min("low").alias("smallest")), ["high"]
    ).join(edges)
    source_node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(
        source_node.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg((bool_or("is_high") & (count("*") > 1)).alias("busy"))
        .where("busy")
        .isEmpty()
    )
