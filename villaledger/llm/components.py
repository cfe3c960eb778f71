"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from villaledger.llm.store import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node ``u`` with the smallest of itself and its neighbours.

    Stored, so that the join after it reads two plain exchanges, whose large
    partitions adaptive execution can split: a hub's edges need no single task.
    """
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    return stored(low.select("u", F.least("u", "m").alias("m")), "nearest")


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b: long) to (node, root): each linked node and its component's smallest node.

    Alternates two star steps until nothing changes: every node hands its
    larger neighbours to the smallest one, then its smaller neighbours too.
    Paths shorten by half in each round, and edges never outnumber the first
    ones by more than the nodes.  No links (or only loops or nulls) give no rows.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "edges")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.where("v > u").join(_nearest(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.distinct(), "large-star")
        low = _nearest(large)
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "small-star")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
