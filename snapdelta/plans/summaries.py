"""Small stored summaries of snapshots, from which changes are estimated
without reading the snapshots again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.entities import ROOT
from snapdelta.functions.dates import snapshot_date
from snapdelta.session import fresh_dir
from snapdelta.sources import tables
from snapdelta.sources.parquet import write_parquet_table


def company_summaries(snaps: DataFrame, log2_entries: int = 16) -> DataFrame:
    """One Theta sketch of the company keys per valid date.

    With 2^16 entries a sketch takes at most 1 MB, however many companies there
    are, and an estimated difference of n companies between dates with u in all
    has a standard error of about sqrt(n * u) / 256.
    """
    day, key = snapshot_date("anomesdia"), F.col(ROOT.key)
    # Sketches skip empty strings, so keys enter as hashes.
    hashed = F.when(key.isNotNull(), F.xxhash64(key))
    return snaps.where(day.isNotNull()).groupBy(day.alias("snapshot_date")).agg(F.theta_sketch_agg(hashed, log2_entries).alias("companies"))


def estimated_changes(summaries: DataFrame) -> DataFrame:
    """Companies that arrived and vanished between every two dates, estimated from their summaries."""
    dates = F.array(*[F.lit(r[0]) for r in summaries.select("snapshot_date").collect()]).cast("array<int>")
    older = summaries.select(
        F.col("snapshot_date").alias("from_date"), F.col("companies").alias("old"),
        F.explode(F.filter(dates, lambda d: d > F.col("snapshot_date"))).alias("to_date"),
    )
    newer = summaries.select(F.col("snapshot_date").alias("to_date"), F.col("companies").alias("new"))
    return older.join(newer, "to_date").select(
        "from_date", "to_date",
        F.theta_sketch_estimate(F.theta_difference("new", "old")).alias("arrived"),
        F.theta_sketch_estimate(F.theta_difference("old", "new")).alias("vanished"),
    )


def sketched_change_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores one summary per registry date and estimates all changes from these."""
    path = fresh_dir(spark, "summaries")
    write_parquet_table(company_summaries(tables.registry(spark, tables_dir)), path)
    return estimated_changes(spark.read.parquet(path))
