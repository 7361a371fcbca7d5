"""The registry's history as validity intervals of unchanged rows.

Full copies repeat nearly all rows from date to date. The archive stores each
content once per run of consecutive dates at which it occurs with the same
number of copies, and gives back every snapshot exactly, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdelta.entities import REGISTRY_COLUMNS
from snapdelta.operators.catalog import collect_dates, date_value
from snapdelta.session import fresh_dir
from snapdelta.sources import tables
from snapdelta.sources.parquet import write_parquet_table

DATE = "anomesdia"


def archive_rows(snapshots: DataFrame, date_column: str = DATE) -> DataFrame:
    """Return ``valid_from``, ``valid_to`` (exclusive, NULL if still valid at the
    newest date), ``copies`` and the other columns of ``snapshots``.

    NULL equals NULL and strings compare exactly. Rows without a valid date are
    left out. Copies are counted map-side, so a row repeated very often is one
    partial count per task; these counts are the only rows that are shuffled.
    """
    dates = collect_dates(snapshots, date_column)
    content = [c for c in snapshots.columns if c != date_column]
    dated = snapshots.withColumn("_date", date_value(snapshots, date_column)).where("_date IS NOT NULL")
    # Each date is a session of its own. Spark shuffles sessions by the other keys alone, so all
    # dates of a content meet here. A text date makes it count in sorted order, which the windows reuse.
    day = F.session_window(F.timestamp_seconds("_date"), "1 millisecond").alias("_day")
    counted = dated.groupBy(*content, day).agg(F.count(F.lit(1)).alias("copies"), F.min(date_column).alias(date_column))
    # The calendar enters the plan as a list; places in it tell which dates follow each other.
    calendar = F.array(*[F.lit(d) for d in dates]).cast("array<int>")
    placed = counted.withColumn("_date", date_value(counted, date_column)).withColumn("_place", F.array_position(calendar, F.col("_date")).cast("int"))
    by_day = Window.partitionBy(*content).orderBy("_day")

    def same_run(beside: Callable[[str], Column], step: int) -> Column:
        follows = beside("_place").over(by_day) == F.col("_place") + step
        return F.coalesce(follows & (beside("copies").over(by_day) == F.col("copies")), F.lit(False))

    ends = placed.withColumns({"_first": ~same_run(F.lag, -1), "_final": ~same_run(F.lead, 1)}).where("_first OR _final")
    last = F.when(F.col("_final"), F.col("_place")).otherwise(F.lead("_place").over(by_day))
    spans = ends.withColumn("_last", last).where("_first")
    return spans.select(F.col("_date").alias("valid_from"), F.get(calendar, F.col("_last")).alias("valid_to"), "copies", *content)


def restore_snapshot(archive: DataFrame, date: int) -> DataFrame:
    """The rows of one date, as they were in its full copy."""
    valid = archive.where((F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date)))
    content = [c for c in archive.columns if c not in ("valid_from", "valid_to", "copies")]
    return valid.select(*content, F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).drop("col")


def snapshot_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry's archive, written as a table of its own and read back."""
    path = fresh_dir(spark, "archive")
    write_parquet_table(archive_rows(tables.registry(spark, tables_dir).select(*REGISTRY_COLUMNS)), path)
    return spark.read.parquet(path)
