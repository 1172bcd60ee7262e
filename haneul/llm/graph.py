"""Connected components by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``edges`` (columns a and b).

    Alternates two steps until nothing changes: every node's larger neighbours, then its smaller ones,
    are tied to the smallest node next to it. Each step keeps components whole and never adds edges.
    """
    def settled(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        pairs = pairs.where("u <> v").distinct().checkpoint()
        return pairs, tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    now, mark = settled(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while True:
        both = now.select(F.col("u").alias("n"), F.col("v").alias("m")).union(now.select("v", "u"))
        low = both.groupBy("n").agg(F.min("m").alias("low")).select("n", F.least("n", "low").alias("low"))
        large = both.where("m > n").join(low, "n").select(F.col("m").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(low)
        now, new_mark = settled(small)
        if new_mark == mark:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(now.select("v", "v").distinct())
        mark = new_mark
