"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the nodes of the
    undirected ``links`` (columns ``a``, ``b``).

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until every node links straight to the smallest of its component. Each step
    is one aggregation and one join, also for a node with very many links, and
    starts from a checkpoint.
    """
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        links = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
                 .select("link.*").where("a != b").distinct().checkpoint())
        # Done once every node has a single link and none links to a linked one.
        unsettled = (links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                                    F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
                     .select("end.*").groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
                     .where("up > 1 OR (up = 1 AND least = 0)"))
        if unsettled.isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
