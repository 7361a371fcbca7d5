"""Repeatable deduplication.

One row survives per key: the smallest by the value columns in code-point
order with NULLs last, so conflicting repeats resolve the same way on every
run and partitioning.  The survivor is found by ``min`` over a NULL-flagged
struct in a grouped aggregate.  Unlike a window, the aggregate combines rows
map-side before the shuffle, so a key that holds a large share of the rows
(the placeholder company, for instance) reaches the reducer as one partial
row per input partition instead of as all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.compare import nulls_last_struct


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` (NULLs group together).

    ``order`` lists the value columns deciding the survivor; by default all
    other columns in table order.  Columns outside ``keys`` and ``order`` are
    dropped.  Output columns keep the input's order.
    """
    keys = list(keys)
    order = [c for c in df.columns if c not in keys] if order is None else list(order)
    survivor = nulls_last_struct(order)
    reduced = df.groupBy(*keys).agg(F.min(survivor).alias("_survivor"))
    wanted = set(keys) | set(order)
    return reduced.select(
        *[F.col(c) if c in keys else F.col("_survivor")[c].alias(c) for c in df.columns if c in wanted]
    )
