"""Connected components of a large undirected graph, by alternating stars.

Every round links each node's greater neighbours to its least one, then its
lesser neighbours likewise.  Both steps keep components intact and flatten
them; when a round changes no link, every node hangs directly on the least
node of its component.  Links are distinct pairs of integers, minima combine
before the shuffle, and hot nodes are split by adaptive skew joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planrollup.llm.storage import kept


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def least_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on a link ``(a, b)``: the least node it reaches.

    Links to oneself add nothing; repeated links and either direction are fine.
    """
    links = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = _mark(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        lesser = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = kept(lesser.union(least.select("a", F.col("m").alias("b"))).distinct())
        after = _mark(links)
        if after == before:
            break
        before = after
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.union(roots)
