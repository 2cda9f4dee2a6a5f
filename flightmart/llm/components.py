"""Connected components of links too many for one machine: alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.shared import Workspace


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (a, b): (``node``, ``component``), its smallest node.

    Each round points every node's larger neighbours, then its smaller ones, at
    the smallest of them. The number of rounds grows with the logarithm of the
    longest chain; it ends when a round changes nothing. Every step is a join or
    a partial aggregate, so no node's links meet in one task.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    edges = work.save(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = work.save(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "stars")
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
