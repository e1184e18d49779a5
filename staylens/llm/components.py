"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.config import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of edges (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one (large star), then its smaller ones (small star).
    The number of rounds grows with the logarithm of the largest component's width,
    and each round is a few aggregations and joins on small rows. Nodes without an
    edge to another node are not returned.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def star(pairs: DataFrame, least: DataFrame) -> DataFrame:
        return pairs.join(least, "u").select(F.greatest("v", "least").alias("a"), F.least("v", "least").alias("b")).filter("a <> b")

    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    before = None
    while True:
        # Large star: neighbours above u, and u itself, go to the smallest neighbour of u.
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = star(both.filter("v > u"), least).union(least.select(F.col("u").alias("a"), F.col("least").alias("b")).filter("a <> b")).distinct()
        # Small star: neighbours below u, and u itself, go to the smallest of them.
        down = large.select(F.col("a").alias("u"), F.col("b").alias("v"))
        least = down.groupBy("u").agg(F.min("v").alias("least"))
        edges = star(down, least).union(least.select(F.col("u").alias("a"), F.col("least").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
