"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.llm.tables import stored


def _join_hubs(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join ``nodes`` to ``edges`` by ``a``, where one node may have most of the edges.

    ``nodes`` comes from a grouping by ``a``. Joining by a second key as well makes Spark
    shuffle both sides for the join alone, and only then can it split a hub's edges.
    """
    again = F.xxhash64("a").alias("_a")
    return edges.select("*", again).join(nodes.select("*", again), ["a", "_a"]).drop("_a")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node of ``edges`` (a long, b long) can reach.

    Alternates two steps until the edges form stars: every node links its larger
    neighbours, and then its smaller ones, to the smallest of them. The number of
    rounds grows with the logarithm of the graph, each is two grouped minima and
    joins, and no node's neighbours are ever gathered in one place. Returns (node,
    component) for every node that has an edge to another; self loops and repeated
    edges do no harm.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "edges")
    while True:
        # Larger neighbours of every node go to the smallest node around it.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _join_hubs(both.where("b > a"), least).select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Smaller neighbours, and the node itself, go to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = _join_hubs(large, lowest).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.where("a <> b").distinct(), "edges")
        # Stars are left when no node has two links down, or links both down and up.
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
            edges.select("b", F.lit(0), F.lit(1)))
        links = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
        if not links.where("down + up > 1").limit(1).count():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
