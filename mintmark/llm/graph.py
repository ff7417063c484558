"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmark.llm.frames import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component: ``node`` and ``root``, for every node with an edge.

    ``edges`` has the columns a and b, in any direction. Each round joins all larger neighbours of a node
    to its smallest one, then all smaller ones, which keeps the edges few and ends after about log n rounds, when
    every node is either a root or has one edge, to its root.
    """
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        # the edge to the smallest one stays, and gives way to one from each other neighbour
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        stars = stored(small.distinct(), "components")
        ends = stars.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(stars.select("b", F.lit(0)))
        open_ends = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > 1 or ups = 1 and least = 0")
        if not open_ends.take(1):
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct())
