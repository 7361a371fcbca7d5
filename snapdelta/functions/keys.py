"""Repairing business keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def restored_key(key: Column | str, length: int) -> Column:
    """Give a key of too few ASCII digits its lost leading zeros back; others stay as they are."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(key.rlike(rf"\A[0-9]{{1,{length - 1}}}\z"), F.lpad(key, length, "0")).otherwise(key)
