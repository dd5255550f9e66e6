"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
In practice the iteration count is logarithmic in the graph diameter. Each step is a min aggregation
with map-side combine followed by a many-to-one join, so adjacency lists are never materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.joins import join_summary
from wattledger.workspace import checkpoint_rows


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (``node``, ``neighbour``) edges, map each ``node`` to ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    endpoint_cols = ("node", "neighbour")
    oriented = input_edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = checkpoint_rows(oriented.filter(F.col("high") != F.col("low")).distinct())
    while not _are_stars(edges):
        edges = checkpoint_rows(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = join_summary(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_summary(edges, min_neighbours, ["high"])
        .select(source_node, "least")
        .toDF("high", "low")
        .distinct()
    )


def _are_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n_edges")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n_edges") > 1)).isEmpty()
