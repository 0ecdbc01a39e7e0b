"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.llm.tables import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it is linked to over any number of links.

    `links` has columns a and b of one orderable type. Nodes without a link to another don't
    appear, roots appear with themselves. Each turn hangs the larger neighbours of every node,
    then the smaller ones, on the smallest neighbour, until all links point at roots. Links
    stay as many as nodes and never leave the cluster.
    """
    edges = links.where(F.col("a") != F.col("b"))
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a")
        edges = checkpointed(
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(smaller.select("a", F.col("low").alias("b")))
            .where(F.col("a") != F.col("b"))
            .distinct()
        )
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots).distinct()
