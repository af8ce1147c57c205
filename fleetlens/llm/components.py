"""Connected components of a graph given as links, by alternating star contraction.

Every round hangs each node's larger neighbours, then its smaller ones, on the smallest node
it knows, so the longest path shrinks by a constant factor. Only minima per node are
aggregated and no neighbour list is gathered, so a node with very many links is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import checkpointed


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b, both long); the component
    is the smallest node reachable. Null ends and self links are ignored."""
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).distinct()
    edges, before = checkpointed(edges), None
    while (now := _digest(edges)) != before:
        before = now
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    # a table of its own, so that the links of a very popular node can be split over tasks
    lowest = checkpointed(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    hung = edges.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.union(lowest.select("a", "m")).distinct()
