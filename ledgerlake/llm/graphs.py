"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.context import work_dir


def components(links: DataFrame) -> DataFrame:
    """Give every node of `links` (a long, b long) the smallest node that it reaches: node, component.

    Each round first moves a node's larger neighbours to its smallest one, then its
    smaller neighbours, so that every component becomes a star around its smallest
    node. Rounds grow with the logarithm of the graph's width. Each round is
    checkpointed; a node with many neighbours is only met in sums and split joins.
    """
    work_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        # Sums of small hashes: ids themselves may be too large to add up.
        state = edges.agg(F.count("*"), *(F.sum(F.xxhash64(*ends) % 1_000_003) for ends in (("a", "b"), ("b", "a")))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
