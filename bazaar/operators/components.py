"""Connected components of link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import drop_stage, stage


def connected_components(links: DataFrame) -> DataFrame:
    """For each node linked to another (columns ``a`` and ``b``, long): ``node`` and ``component``, its smallest reachable node.

    Alternates two steps until only stars are left: every node hangs its
    larger neighbours on its smallest one, then its smaller neighbours as
    well. The number of passes grows with the logarithm of the longest chain.
    Each pass is written to the shared folder, and the pass before is dropped.
    A node with very many links is summed up before it is shuffled, and its
    join partition can be split.
    """
    spark = links.sparkSession
    tree = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    tree, path = stage(tree)
    while not _only_stars(tree):
        both = tree.union(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        before = path
        tree, path = stage(smaller.union(least).distinct())
        drop_stage(spark, before)
    return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tree.select("b", "b").distinct())


def _only_stars(tree: DataFrame) -> bool:
    """Whether every node hangs on one node, which hangs on nothing itself."""
    hangs_on = tree.select("a", "b").union(tree.select(F.col("b").alias("a"), "b"))
    return hangs_on.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high")).where("low != high").isEmpty()
