"""Connected components of a graph of links, whatever its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.llm import storage


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): root is the smallest node it is connected with.

    Every round hangs each node's neighbours on the smallest of them, first the larger ones, then the smaller
    ones, until only stars are left; that takes few rounds even for long chains. Each round is stored, so a lost
    executor costs one round at most. Links of a node with itself keep it in the result; nulls are left out.
    """
    edges = links.where("a IS NOT NULL AND b IS NOT NULL")
    edges = storage.save(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        roots = least.where("u = m").select("u", F.col("u").alias("v"))
        larger = larger.union(roots).distinct()
        nearest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = storage.save(smaller.union(nearest.select("u", F.col("m").alias("v"))).distinct(), "links")
        # A star's centre is its own root: no node hangs on one that hangs elsewhere.
        hung = stars.where("u <> v")
        if hung.join(hung.select(F.col("u").alias("v")), "v", "left_semi").isEmpty() and \
                hung.groupBy("u").count().where("count > 1").isEmpty():
            return stars.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root"))
        edges = stars
