"""Setting aside rows that a later step does not need, before they are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of 64 marks each, a power of two: some 10 MB at any number of repeated keys. Beyond
#: ten million of them ever more other rows are kept too; results do not depend on it.
MARK_ROWS = 1 << 18


def possibly_repeated(
    rows: DataFrame, keys: Sequence[str], counts: DataFrame | None = None, mark_rows: int = MARK_ROWS
) -> DataFrame:
    """All rows whose ``keys`` occur more than once, with few others among them. NULLs are equal.

    ``counts`` may hold the number ``n`` of rows of each of the keys; else their hashes are
    counted. The hash of a repeated key sets one mark, and rows without a mark are surely the
    only ones with their keys. Only the marks are broadcast, and no row of ``rows`` is shuffled.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    if counts is None:
        counts = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n"))
    else:
        counts = counts.withColumn("_hash", F.xxhash64(*keys))
    place = F.shiftright("_hash", 6).bitwiseAND(F.lit(mark_rows - 1)).alias("_place")
    marks = counts.where("n > 1").groupBy(place).agg(F.expr("bit_or(1L << int(_hash & 63))").alias("_marks"))
    marked = hashed.select("*", place).join(F.broadcast(marks), "_place").where("getbit(_marks, int(_hash & 63)) = 1")
    return marked.select(*rows.columns)
