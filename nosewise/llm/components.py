"""Connected components of a graph held as a table of edges, by large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosewise.llm.tables import stored


def components(edges: DataFrame, made: list[str] | None = None) -> DataFrame:
    """Give every node that has an edge its component's smallest node: columns node, component.

    `edges` has columns a and b, in any direction, repeated or not. Each round ties all larger
    neighbours of a node to its smallest one, then all smaller ones; the table of edges never
    grows, and the number of rounds follows the logarithm of the components' size. Only counts
    come to the driver. Paths of stored tables are added to `made`.
    """
    def tied(e: DataFrame, larger: bool) -> DataFrame:
        both = e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both if larger else both.where("b < a")
        least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = near.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        return moved.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges", made)
    before, after = None, state(now)
    while before != after and after[0]:
        now = stored(tied(tied(now, True), False).distinct(), "edges", made)
        before, after = after, state(now)
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
