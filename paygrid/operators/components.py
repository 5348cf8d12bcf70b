"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from paygrid.sources.staging import discard, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is
    named by its smallest node.

    Alternates two steps until nothing changes, which takes about the
    logarithm of the longest chain: link each node's larger neighbours to its
    smallest one, then its smaller neighbours.  Both keep what is connected
    connected and end in one star per component.  Links are rows, so a node
    with very many neighbours is spread like any other skewed join.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stage(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stage(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = Observation()
        old, links = links, stage(small.union(least).distinct().observe(
            now, F.count(F.lit(1)).alias("links"), F.sum(F.xxhash64("a", "b") % (1 << 40)).alias("checksum")), "links")
        discard(old, large)
        if now.get == before:
            break
        before = now.get
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
