"""Keys that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.session import shared_dir


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def smallest_linked(links: DataFrame) -> DataFrame:
    """Return each linked ``key`` and the ``smallest`` key that it reaches.

    ``links`` has the columns ``a`` and ``b``, in any direction; circles, repeats
    and links of a key with itself are fine, NULLs are ignored. Each round hangs
    the larger and then the smaller neighbours of every key onto its smallest one
    (the star contraction), so the number of rounds grows with the logarithm of
    the longest chain. Rounds are checkpointed, so a lost executor repeats one only.
    """
    shared_dir(links.sparkSession)
    found, before = links.where("a != b").select("a", "b").distinct().checkpoint(), None
    while True:
        state = tuple(found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return found.select(F.col("a").alias("key"), F.col("b").alias("smallest")).unionByName(
                found.select(F.col("b").alias("key"), F.col("b").alias("smallest")).distinct()
            )
        before = state
        near = _both_ways(found)
        centre = near.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        larger = near.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = _both_ways(larger).where("b < a")
        centre = near.groupBy("a").agg(F.min("b").alias("m"))
        smaller = near.join(centre, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        found = smaller.unionByName(centre.select("a", F.col("m").alias("b"))).distinct().checkpoint()
