"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleforge.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that has a link.

    Large-star and small-star steps in turn: each moves a node's neighbours to
    the smallest one nearby, until every component is a star around its
    smallest node.  Each round is written out, so no plan grows with the number
    of rounds and lost executors cost one round at most.  Links with a null
    side, from a node to itself and repeated links have no effect.
    """
    high, low = F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    edges = materialize(links.filter(F.col(left) != F.col(right)).select(high, low).distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if found == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component"))).distinct()
        state = found
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = both.groupBy("node").agg(F.min("other").alias("target")).withColumn("target", F.least("node", "target"))
        # Large star: larger neighbours move to the smallest node around.
        moved = (both.join(smallest, "node").filter("other > node")
                 .select(F.col("other").alias("high"), F.col("target").alias("low")).distinct())
        moved = materialize(moved)
        # Small star: smaller neighbours move there too.
        smallest = moved.groupBy("high").agg(F.min("low").alias("target"))
        edges = materialize(moved.join(smallest, "high").select(F.col("low").alias("high"), F.col("target").alias("low"))
                            .filter("high != low").unionByName(smallest.select("high", F.col("target").alias("low"))).distinct())
