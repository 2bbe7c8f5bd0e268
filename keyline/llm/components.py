"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in ``links``, which has the long columns a and b.

    Each round links a node's larger neighbours, then its smaller ones, to the smallest of all (Kiveris and others,
    Connected Components in MapReduce and Beyond), until every node is linked to its component's smallest node
    alone.  Rounds grow with the logarithm of the longest chain, and each is written to the shared folder.
    """
    edges = staged(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = staged(large.where("a != b").distinct(), "links")

        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .unionByName(smallest.select("a", F.col("low").alias("b")))
        edges = staged(small.where("a != b").distinct(), "links")

        # Rounds keep components whole, so once no node has two links or is linked to a linked node, all are stars.
        ends = edges.select("a", F.lit(1).alias("links"), F.lit(0).alias("centre")).unionByName(
            edges.select(F.col("b").alias("a"), F.lit(0).alias("links"), F.lit(1).alias("centre")))
        if ends.groupBy("a").agg((F.sum("links") + F.max("centre")).alias("roles")).where("roles > 1").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
