"""Connected components of a link table, by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct())


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node but the smallest.

    ``links`` has columns ``a`` and ``b`` in either order.  Repeated links and
    links from a node to itself change nothing.  A node that is missing from the
    result is the smallest of its component or has no link.  Hubs are reduced by
    map-side minima, so no task gathers all links of a node.
    """
    edges = scratch.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), f"{name}-0")
    before, step = None, 0
    while True:
        marks = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if marks == before or not marks[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = marks, step + 1
        edges = scratch.store(_small_star(_large_star(edges)), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
