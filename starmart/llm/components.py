"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every linked node.

    ``links`` has two bigint columns, ``a`` and ``b``; direction, repeats and
    self-links don't matter.  Links are rewired towards the smallest
    neighbour until only stars are left; this takes a number of steps that grows
    with the logarithm of the longest chain.  Each step is a grouping and a join
    whose large keys Spark can split, and ends in a checkpoint.
    """
    checkpoint_root(links.sparkSession)
    stars = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = _state(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        lower = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(lower, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = moved.unionByName(lower.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        after = _state(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
