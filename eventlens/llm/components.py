"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node with an edge (columns ``a`` and ``b``, numbers): ``node`` and ``component``, its smallest node.

    Nodes link their larger neighbours, then their smaller ones, to the smallest
    node they know, until nothing changes: then every node is linked to the
    smallest of its component and to nothing else. The number of rounds grows
    with the logarithm of the number of nodes. Minima are taken inside each
    task first, so a node with very many edges is no burden; only a count and a
    checksum of the edges reach the driver.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct()
    state = None
    while True:
        links = materialise(links, "component-links")
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state or not now[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
