"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (a, b); a component is its smallest id.

    Alternates two steps until nothing changes: each node links its larger neighbours to
    its smallest one, then its smaller neighbours likewise. Chains shrink to stars in a
    number of rounds that grows with the logarithm of the graph, and no step gathers the
    neighbours of a node.
    """
    edges = saved(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = (both.filter("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = large.distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(root, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter("a <> b").unionByName(root.select("a", F.col("m").alias("b"))).distinct())
        edges = saved(small, "links")
        state = edges.agg(F.count("*"), F.sum("a"), F.sum("b"),
                          F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
