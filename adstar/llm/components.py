"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them: the larger ones, or the smaller ones."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        both = both.union(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        both = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    tied = both.join(least, "u")
    if large:
        out = tied.where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        out = tied.select(F.col("m").alias("a"), F.col("v").alias("b")).union(least.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of links ``a``, ``b``.

    Alternates two steps that hang nodes on their smallest neighbour until nothing changes, which
    takes a number of steps that grows with the logarithm of the graph.  Hubs are never gathered:
    each step is a partial minimum and a join.
    """
    links, state = materialize(links.where("a <> b").select("a", "b").distinct(), "links"), None
    while True:
        after = materialize(_star(_star(links, large=True), large=False), "links")
        now = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % F.lit(1 << 40))).first()
        links = after
        if now == state or not now[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(links.select(F.col("a"), F.col("a"))).distinct()
        state = now
