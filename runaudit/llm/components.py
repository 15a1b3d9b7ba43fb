"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.operators.relational import lookup_join
from runaudit.session import Stage


def connected_components(input_edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each non-root ``node`` of the edges (``a``, ``b``) to its ``root``, the smallest node in its component.

    Each iteration sets every node's parent to its smallest neighbour and rewires every edge to the parents of its
    endpoints (Liu and Tarjan, "Simple Concurrent Labeling Algorithms", 2019). The edge count never grows, a
    chain halves in length with each iteration, and no task has to collect a node's adjacency list.
    """
    edges = stage(_canonicalise_edges(input_edges.withColumn("moved", F.lit(True))))
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        edges_with_parents = lookup_join(
            lookup_join(edges, parents, "high"),
            parents.toDF("low", "low_parent"),
            "low",
        )
        is_parent_edge = F.col("low") == F.col("parent")
        rewired_edges = edges_with_parents.select(
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent")).alias("a"),
            F.coalesce("low_parent", "low").alias("b"),
            (~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved"),
        )
        edges = stage(_canonicalise_edges(rewired_edges))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    return edges.filter("a <> b").groupBy(*endpoints).agg(F.max("moved").alias("moved"))
