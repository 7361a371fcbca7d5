"""Snapshot dates: which exist, which to compare, how many rows each has.

A run issues one date query: the distinct valid dates of the table, a list
bounded by the calendar (at most one per day of history), never by the data
volume.  Everything else is resolved from that list, and the chosen dates are
then used as literals so Spark prunes partitions and pushes filters into the
scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.dates import is_snapshot_date, snapshot_date

ENTITY_BASES = ("CNPJ9", "CNPJ14")
MODES = ("delta", "full")


def date_value(snapshots: DataFrame, date_column: str = "anomesdia") -> Column:
    """The date as an integer ``yyyyMMdd``: text dates are valid only as eight digits."""
    kind = dict(snapshots.dtypes)[date_column]
    if kind == "string":
        return snapshot_date(date_column)
    if kind.startswith(("date", "timestamp")):
        return F.date_format(date_column, "yyyyMMdd").cast("int")
    return F.col(date_column)


def on_dates(snapshots: DataFrame, dates: Sequence[int], date_column: str = "anomesdia") -> Column:
    """Rows of some dates. Literals have the column's own type, so partitions and row groups are pruned."""
    kind = dict(snapshots.dtypes)[date_column]
    if kind == "string":
        return F.col(date_column).isin(*[f"{d:08d}" for d in dates])
    if kind.startswith(("date", "timestamp")):
        return F.to_date(date_column).isin(*[datetime.strptime(f"{d:08d}", "%Y%m%d").date() for d in dates])
    return F.col(date_column).isin(*dates)


def valid_dates(snapshots: DataFrame, date_column: str = "anomesdia") -> DataFrame:
    """Distinct valid snapshot dates as integers (column ``snapshot_date``)."""
    d = date_value(snapshots, date_column)
    return snapshots.select(d.alias("snapshot_date")).where(F.col("snapshot_date").isNotNull()).distinct()


def collect_dates(snapshots: DataFrame, date_column: str = "anomesdia") -> list[int]:
    """The one date query: distinct valid dates, ascending, on the driver."""
    return sorted(r[0] for r in valid_dates(snapshots, date_column).collect())


def latest_two(snapshots: DataFrame, date_column: str = "anomesdia") -> DataFrame:
    """The two greatest distinct valid dates as a top-2 (``snapshot_date``)."""
    return valid_dates(snapshots, date_column).orderBy(F.desc("snapshot_date")).limit(2)


def latest_date(snapshots: DataFrame, date_column: str = "anomesdia") -> DataFrame:
    """One row: the greatest valid date, NULL if there is none; one global
    max, combined map-side."""
    return snapshots.agg(F.max(date_value(snapshots, date_column)).alias("latest_date"))


def previous_date(snapshots: DataFrame, date_column: str = "anomesdia") -> DataFrame:
    """One row: the greatest valid date below the greatest one."""
    top = latest_two(snapshots, date_column)
    return top.agg(F.when(F.count(F.lit(1)) == 2, F.min("snapshot_date")).cast("int").alias("previous_date"))


class Resolved(NamedTuple):
    """The dates one run compares (``prev`` is ``None`` in full mode)."""

    last: int
    prev: int | None


def _unset(pin: int | None) -> bool:
    return pin is None or pin == 0


def resolve_pair(
    dates: Sequence[int], mode: str = "delta", last: int | None = None, previous: int | None = None
) -> Resolved:
    """Pick the dates of one run from the available ``dates``.

    A pinned date (non-zero) wins; otherwise ``last`` is the newest date and
    ``previous`` the newest date below ``last``.  A pinned date without a
    snapshot, or a delta run with no earlier snapshot, is a ``ValueError``.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    available = set(dates)
    if _unset(last):
        if not available:
            raise ValueError("the snapshot table has no valid snapshot date")
        last = max(available)
    elif last not in available:
        raise ValueError(f"no snapshot dated {last}")
    if mode == "full":
        return Resolved(last, None)
    if _unset(previous):
        earlier = [d for d in available if d < last]
        if not earlier:
            raise ValueError(f"no snapshot earlier than {last}")
        previous = max(earlier)
    elif previous not in available:
        raise ValueError(f"no snapshot dated {previous}")
    return Resolved(last, previous)


def resolve_requests(requests: DataFrame, dates: Sequence[int], bases: Sequence[str] = ENTITY_BASES) -> DataFrame:
    """Resolve every run request against the available dates, as columns.
    ``bases`` are the entities that a request may name.

    Adds ``last_date``, ``prev_date`` and ``outcome`` (``ok``, ``skipped``,
    ``bad_entity``, ``bad_mode``, ``missing_date`` or ``no_previous``).  The
    dates list enters the plan as one array literal, so each request is
    resolved by built-in expressions without a join.
    """
    avail = F.array(*[F.lit(int(d)) for d in sorted(set(dates))]).cast("array<int>")
    last_pin = F.col("last_partition_date")
    prev_pin = F.col("previous_partition_date")
    last_set = last_pin.isNotNull() & (last_pin != 0)
    prev_set = prev_pin.isNotNull() & (prev_pin != 0)
    last_date = F.when(last_set, last_pin).otherwise(F.array_max(avail))
    below = F.array_max(F.filter(avail, lambda d: d < last_date))
    delta = F.col("type_process") == "delta"
    prev_date = F.when(~delta, F.lit(None)).when(prev_set, prev_pin).otherwise(below)
    outcome: Column = (
        F.when(~F.coalesce(F.col("is_to_process"), F.lit(False)), F.lit("skipped"))
        .when(~F.coalesce(F.col("base").isin(*bases), F.lit(False)), F.lit("bad_entity"))
        .when(~F.coalesce(F.col("type_process").isin(*MODES), F.lit(False)), F.lit("bad_mode"))
        .when(last_date.isNull(), F.lit("missing_date"))
        .when(last_set & ~F.array_contains(avail, last_pin), F.lit("missing_date"))
        .when(delta & prev_set & ~F.array_contains(avail, prev_pin), F.lit("missing_date"))
        .when(delta & prev_date.isNull(), F.lit("no_previous"))
        .otherwise(F.lit("ok"))
    )
    ok = outcome == "ok"
    return requests.select(
        "*",
        F.when(ok, last_date).cast("int").alias("last_date"),
        F.when(ok, prev_date).cast("int").alias("prev_date"),
        outcome.alias("outcome"),
    )


def date_row_counts(snapshots: DataFrame, date_column: str = "anomesdia") -> DataFrame:
    """Rows per valid date text, as ``(snapshot_date int, row_count)``."""
    return (
        snapshots.where(is_snapshot_date(date_column))
        .groupBy(F.col(date_column).cast("int").alias("snapshot_date"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
