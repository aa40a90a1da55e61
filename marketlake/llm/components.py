"""Connected components of a link table, by alternating star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rows of links in one file of a round. Few links in few files keep a round short.
ROWS_IN_FILE = 1_000_000


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """(a, b) with b the smallest neighbour of a, or a itself if that is smaller."""
    return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node in the links (a, b); group is the component's smallest node.

    Each round points the larger neighbours of every node at its smallest neighbour, then the
    smaller ones; the number of rounds grows with the logarithm of the longest chain. No
    component is gathered in one place, and each round is cut off by a checkpoint.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before, now = None, _fingerprint(edges)
    while now != before and now[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_to_smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = _to_smallest(large)
        edges = (large.join(small, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(small.select("a", F.col("least").alias("b"))).distinct().coalesce(1 + now[0] // ROWS_IN_FILE).checkpoint())
        before, now = now, _fingerprint(edges)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("group"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("group"))).distinct())
