"""Connected components by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.session import Stages


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node links to one smaller node at most, and that one to none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up"))
    )
    counts = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return counts.agg(F.max(F.expr("down > 1 or (down = 1 and up = 1)"))).first()[0] is not True


def connected_components(edges: DataFrame, stages: Stages) -> DataFrame:
    """Label the nodes of an undirected graph with the least node they reach.

    ``edges`` holds columns ``a`` and ``b`` of a type that can be ordered;
    loops, repeated and reversed edges are allowed, rows with a null are
    ignored.  Returns ``node`` and ``component`` for every node that has an
    edge to another one, except for the least node of each component, which
    would point to itself.

    Each round reduces over neighbours with partial aggregation and joins back
    on the node, so a node with very many neighbours is never gathered in one
    task.  The number of rounds grows with the logarithm of the graph's size;
    a graph whose links all point to least nodes already takes none.
    """
    down = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stages.write(down.distinct())
    while not _all_stars(edges):
        moved = stages.write(_small_star(_large_star(edges)))
        stages.drop(edges)
        edges = moved
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
