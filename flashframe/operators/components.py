"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashframe.scratch import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link to another.

    ``links`` holds pairs ``a, b`` of numbers in any order. Returns ``node, component``, the
    smallest node reachable, for all nodes but the smallest of each component. Alternating star
    contraction: each node hangs its larger, then its smaller neighbours on the
    smallest one it knows, until only stars are left. A hub costs no more than its links.
    """
    stars = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = (
            both.join(least, both["a"] == least["n"]).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        larger = larger.distinct()
        least = larger.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("least"))
        joined = larger.join(least, larger["a"] == least["n"])
        smaller = joined.select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")
        )
        stars = cut_lineage(smaller.distinct())
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
