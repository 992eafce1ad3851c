"""Connected components of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.plans._io import persist


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to the smallest of its neighbours and itself.

    The smallest neighbours are written before the join, so that a node with very
    many links is a skewed join that Spark can split.
    """
    both = edges if not larger else edges.union(edges.select("b", "a"))
    least = persist(edges.sparkSession, both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "star_least")
    linked = both.join(least, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
    return persist(edges.sparkSession, linked.where("a <> b").distinct(), "star_edges")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other link."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    sums = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return sums.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node."""
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = persist(links.sparkSession, links.where("a <> b").select(a, b).distinct(), "links")
    while not _are_stars(edges):
        edges = _star(_star(edges, larger=True), larger=False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels(node, component)`` after ``links(a, b)`` have joined some of the components.

    Only the components that the links touch are worked on, so later links cost little.
    Nodes without a label so far are components of their own.
    """
    a, b = (labels.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in "ab")
    ends = links.join(a, "a", "left").join(b, "b", "left")
    moved = components(ends.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    every = labels.union(moved.select("node", F.col("node").alias("component"))).dropDuplicates(["node"])
    moved = moved.select(F.col("node").alias("component"), F.col("component").alias("joins"))
    out = every.join(moved, "component", "left").select("node", F.coalesce("joins", "component").alias("component"))
    return persist(labels.sparkSession, out, "labels")
