"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopline.llm.storage import release, stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``links`` (``a``, ``b``) but the roots.

    Each round points all larger neighbours of a node, and then the node itself,
    at the smallest one known. Paths shorten by a factor each round, and no step
    gathers a component in one place.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
                   "component-edges")
    state = _state(edges)
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        # One row per edge, so repeated ones can wait for the end of the round.
        large = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")),
                       "component-stars")
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").where("b != least").select("b", "least").union(smallest).toDF("a", "b").distinct()
        before, edges = edges, stored(small, "component-edges")
        release(before, large)
        reached = _state(edges)
        if reached == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = reached
