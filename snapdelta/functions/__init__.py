"""Column expressions shared by the operators; all are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from snapdelta.functions.compare import differs, differs_null_safe, nulls_last_struct
from snapdelta.functions.dates import calendar_date, is_calendar_date, is_snapshot_date, snapshot_date, snapshot_date_text

__all__ = [
    "differs", "differs_null_safe", "nulls_last_struct",
    "is_snapshot_date", "snapshot_date", "snapshot_date_text", "is_calendar_date", "calendar_date",
]
