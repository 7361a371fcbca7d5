"""Comparison rules of the change definitions.

``differs`` is the registry feed's rule: two values differ only when both are
non-NULL and unequal, so a value cleared to or filled from NULL is no change.
``differs_null_safe`` treats NULL as a value of its own.  Strings compare as
exact code points: case, spaces and Unicode normal form all count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def differs(a: Column | str, b: Column | str) -> Column:
    """Both non-NULL and unequal; never NULL itself."""
    return F.coalesce(_col(a) != _col(b), F.lit(False))


def differs_null_safe(a: Column | str, b: Column | str) -> Column:
    """Unequal with NULL equal to NULL and unequal to any value."""
    return ~_col(a).eqNullSafe(_col(b))


def any_differs(pairs: Sequence[tuple[Column, Column]], null_safe: bool = False) -> Column:
    test = differs_null_safe if null_safe else differs
    out = F.lit(False)
    for a, b in pairs:
        out = out | test(a, b)
    return out


def nulls_last_struct(columns: Sequence[str | Column], names: Sequence[str] | None = None) -> Column:
    """A struct whose natural ordering is the columns' lexicographic order with
    NULLs last.  Each value is preceded by its NULL flag (false sorts first),
    so ``min`` over the struct picks the row smallest by the columns, NULLs
    last, and strings compare by code point.  Fields keep the column names.
    """
    fields = []
    for i, c in enumerate(columns):
        col = _col(c)
        name = names[i] if names is not None else (c if isinstance(c, str) else f"c{i}")
        fields.append(col.isNull().alias(f"_null_{i}"))
        fields.append(col.alias(name))
    return F.struct(*fields)
