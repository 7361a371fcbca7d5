"""Snapshot date expressions.

A snapshot date is stored as ``yyyyMMdd`` text.  Only values made of exactly
eight ASCII digits take part in date resolution; anything else (``202504``,
``26/04/2025``, empty, NULL) is ignored rather than cast, because Spark's ANSI
mode would raise on a bad cast and a silently dropped row would look like a
deletion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EIGHT_DIGITS = r"\A[0-9]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_snapshot_date(c: Column | str) -> Column:
    """True when the text is exactly eight ASCII digits (NULL stays NULL)."""
    return _col(c).rlike(EIGHT_DIGITS)


def snapshot_date(c: Column | str) -> Column:
    """The date as an integer ``yyyyMMdd``, NULL when it is not eight digits."""
    c = _col(c)
    return F.when(is_snapshot_date(c), c.cast("int"))


def snapshot_date_text(d: Column | str | int) -> Column:
    """An integer date written back as eight-digit text (zero padded)."""
    if isinstance(d, int):
        return F.lit(f"{d:08d}")
    return F.format_string("%08d", _col(d))


def calendar_date(c: Column | str) -> Column:
    """The ``DateType`` value of eight-digit text that forms a real calendar
    date, NULL otherwise (``20250230`` is not a date)."""
    c = _col(c)
    parsed = F.try_to_date(c, "yyyyMMdd")
    return F.when(is_snapshot_date(c) & (F.date_format(parsed, "yyyyMMdd") == c), parsed)


def is_calendar_date(c: Column | str) -> Column:
    """True only for eight ASCII digits forming a real date; never NULL."""
    return F.coalesce(calendar_date(c).isNotNull(), F.lit(False))
