"""Groups of nodes that are connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.plans.workspace import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is its least node.

    In turn every node hands its larger neighbours, then its smaller ones, to the least of
    them, until nothing changes; the rounds grow with the logarithm of the longest
    chain.  Null and self links are ignored.
    """
    edges = stored(links.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "links")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == seen:
            return edges.selectExpr("a node", "b component").union(edges.selectExpr("b", "b").distinct())
        seen = mark
        both = edges.union(edges.selectExpr("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").selectExpr("b a", "m b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").selectExpr("b a", "m b")
        edges = stored(small.union(least).distinct(), "links")
