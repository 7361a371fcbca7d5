"""Pairing the two sides of a diff.

Both sides are tagged and combined, then grouped once by key.  Per key the
aggregate keeps the survivor of each side (see ``dedup``) as a struct, so one
shuffle both deduplicates the sides and lines them up: there is no separate
join, and the output is hash-partitioned by key for a following enrichment
join.  Keys with a NULL part never match: their group is split back into one
lone row per side.

The result has the key columns, ``_l`` (newer side) and ``_p`` (older side),
each a struct of the value columns or NULL when that side lacks the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.compare import nulls_last_struct

LAST = "_l"
PREV = "_p"
IS_LAST = "_is_last"


def last(c: str) -> Column:
    """A value column of the newer side."""
    return F.col(LAST)[c]


def prev(c: str) -> Column:
    """A value column of the older side."""
    return F.col(PREV)[c]


def in_last() -> Column:
    return F.col(LAST).isNotNull()


def in_prev() -> Column:
    return F.col(PREV).isNotNull()


def pair_tagged(tagged: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Pair rows of a combined frame whose boolean ``_is_last`` column tells
    the side.  See the module docstring for the output."""
    keys, values = list(keys), list(values)
    survivor = nulls_last_struct(values)
    grouped = tagged.groupBy(*keys).agg(
        F.min(F.when(F.col(IS_LAST), survivor)).alias("_sl"),
        F.min(F.when(~F.col(IS_LAST), survivor)).alias("_sp"),
    )
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    none_l = F.when(F.lit(False), F.col("_sl"))
    none_p = F.when(F.lit(False), F.col("_sp"))
    images = F.when(
        null_key,
        F.array(
            F.struct(F.col("_sl").alias("sl"), none_p.alias("sp")),
            F.struct(none_l.alias("sl"), F.col("_sp").alias("sp")),
        ),
    ).otherwise(F.array(F.struct(F.col("_sl").alias("sl"), F.col("_sp").alias("sp"))))
    split = grouped.select(*keys, F.inline(images)).where(F.col("sl").isNotNull() | F.col("sp").isNotNull())

    def strip(side: str) -> Column:
        return F.when(F.col(side).isNotNull(), F.struct(*[F.col(side)[v].alias(v) for v in values]))

    return split.select(*keys, strip("sl").alias(LAST), strip("sp").alias(PREV))


def pair_sides(
    newer: DataFrame, older: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Pair two DataFrames holding the same columns (newer and older side)."""
    cols = list(dict.fromkeys([*keys, *values]))
    tagged = newer.select(*cols, F.lit(True).alias(IS_LAST)).unionByName(
        older.select(*cols, F.lit(False).alias(IS_LAST))
    )
    return pair_tagged(tagged, keys, values)


def pair_dates(
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    date_column: str,
    last_value: object,
    prev_value: object,
    row_filter: Column | None = None,
) -> DataFrame:
    """Pair the rows of two dates of one table, read in a single scan.

    The date predicate is an ``IN`` over literals, which Spark pushes into the
    Parquet scan and uses for partition pruning.
    """
    if last_value == prev_value:
        side = rows.where(F.col(date_column) == F.lit(last_value))
        if row_filter is not None:
            side = side.where(row_filter)
        return pair_sides(side, side, keys, values)
    cond = F.col(date_column).isin(last_value, prev_value)
    if row_filter is not None:
        cond = cond & row_filter
    cols = list(dict.fromkeys([*keys, *values]))
    tagged = rows.where(cond).select(*cols, (F.col(date_column) == F.lit(last_value)).alias(IS_LAST))
    return pair_tagged(tagged, keys, values)
