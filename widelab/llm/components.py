"""Connected components of a link table by alternating star contraction.

Each round links every node to its smallest neighbour (first the larger
neighbours, then the smaller ones), so trees flatten to stars in a number of
rounds that grows with the logarithm of the longest chain.  All links stay in
Spark; a round is two aggregations and two joins, written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from widelab.llm.store import stored


def _attach_smallest(links: DataFrame) -> DataFrame:
    """Links (u, v) with m, the smallest of u and its neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("w"))
    return links.join(least, "u").select("u", "v", F.least("u", "w").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = _attach_smallest(both).where("v > u")
    return near.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    near = _attach_smallest(links)
    moved = near.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(near.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for each node of ``links(a, b)``; component is the smallest node reachable.

    Links may repeat, point either way or join a node to itself; nodes that
    only link to themselves, and an empty table, give no rows.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    # Contraction keeps the node set and only lowers v, so equal totals mean an unchanged table.
    totals = [F.count(F.lit(1)), F.sum(F.col("v").cast("decimal(38,0)")), F.countDistinct("v")]
    before = None
    while True:
        now = tuple(links.agg(*totals).first())
        if now[0] == 0 or now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        links = stored(_small_star(_large_star(links)), "links")
