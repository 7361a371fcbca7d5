"""Connected components of a graph given as a table of links.

Alternates two rewrites of the link table: every node's larger neighbours are
attached to the smallest node next to it, then its smaller neighbours are.
Components shrink to stars around their smallest node in a few rounds. Each
round is a grouped minimum, combined before the shuffle, and a join, so no
neighbourhood is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.tables import stored


def _attach(edges: DataFrame) -> DataFrame:
    """Links ``from`` -> ``to`` replaced by ``to`` -> smallest of ``from`` and all it points to."""
    least = edges.groupBy("from").agg(F.min("to").alias("least"))
    joined = edges.join(least, "from")
    return joined.select("from", "to", F.least("from", "least").alias("least"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("from", "to").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node`` and ``component``, the smallest node reachable from it.

    Only nodes with a link to another node are returned. Links may repeat and
    run either way; links with a NULL end and links of a node to itself are
    ignored.
    """
    pairs = links.where(F.col(a) != F.col(b))
    edges = stored(pairs.select(F.greatest(a, b).alias("from"), F.least(a, b).alias("to")).distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("to").alias("from"), F.col("from").alias("to")))
        large = _attach(both).where(F.col("to") > F.col("from")).select(F.col("to").alias("from"), F.col("least").alias("to")).distinct()
        small = _attach(large)
        own = small.select("from", F.col("least").alias("to"))
        rest = small.where(F.col("to") != F.col("least")).select(F.col("to").alias("from"), F.col("least").alias("to"))
        edges = stored(own.unionByName(rest).distinct(), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("from").alias("node"), F.col("to").alias("component"))
    return nodes.unionByName(edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
