"""Parquet tables: reading the two sides of a diff, replacing table folders,
and maintaining date-partitioned snapshot tables in the catalog.

Dated tables are catalog tables partitioned by their date column only
(identifiers stay strings; a partition value ``0001`` would read back as the
integer 1).  New dates are published with a dynamic partition overwrite, so
Spark stages the files and moves them into place only when the write job
commits; a date is retired with ``ALTER TABLE ... DROP PARTITION``, which for
a managed table removes the stored files as well as the catalog entry.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _place(path: str, encoded: bool = False) -> tuple[str, str]:
    """Store (scheme and authority, "" if not named) and folder of a path, the folder with a final slash."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        scheme, rest = "", path
    authority, slash, folder = rest[2:].partition("/") if rest.startswith("//") else ("", "", rest)
    folder = slash + folder
    if not scheme and not folder.startswith("/"):
        folder = f"{os.getcwd()}/{folder}"
    return f"{scheme}:{authority}" if scheme else "", (unquote(folder) if encoded else folder).rstrip("/") + "/"


def refuse_input_target(df: DataFrame, path: str) -> None:
    """Raise if ``path`` is, lies under or lies above a folder whose files ``df``
    reads, in any file format and also through the catalog.

    A path that names no store is taken to be in every store."""
    store, target = _place(path)
    for folder in sorted({name.rpartition("/")[0] for name in df.inputFiles()}):
        source_store, source = _place(folder, encoded=True)
        if (not store or store == source_store) and (source.startswith(target) or target.startswith(source)):
            raise ValueError(f"refusing to overwrite {path}: it is also an input ({folder})")


def write_parquet_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the table folder ``path`` with ``df`` as Parquet.

    Column names must be distinct (Parquet cannot store repeated names) and
    the target must not be one of ``df``'s inputs.
    """
    seen: set[str] = set()
    repeated = sorted({c for c in df.columns if c.lower() in seen or seen.add(c.lower())})
    if repeated:
        raise ValueError(f"repeated column names {repeated}")
    refuse_input_target(df, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_snapshot_pair(
    current: DataFrame, baseline: DataFrame, current_date: int, baseline_date: int, date_column: str = "data"
) -> DataFrame:
    """Rows of ``current`` at ``current_date`` tagged ``side = 'last'`` and
    rows of ``baseline`` at ``baseline_date`` tagged ``'prev'``; the date
    literals prune partitions, so other dates are not read."""
    last = current.where(F.col(date_column) == current_date).select(F.lit("last").alias("side"), "*")
    prev = baseline.where(F.col(date_column) == baseline_date).select(F.lit("prev").alias("side"), "*")
    return last.unionByName(prev)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def save_partitioned_table(df: DataFrame, table: str, date_column: str) -> None:
    """Create (or replace) a managed table partitioned by ``date_column``."""
    df.write.mode("overwrite").format("parquet").partitionBy(date_column).saveAsTable(table)


def save_bucketed_table(df: DataFrame, table: str, key: str, buckets: int) -> None:
    """Store ``df`` as a managed Parquet table hash-bucketed and sorted by
    ``key``.

    A crosswalk stored this way is read already partitioned by key: when
    ``buckets`` equals the session's shuffle partitions, a delta feed joins it
    without shuffling the crosswalk (only the delta's own aggregate
    shuffles), run after run.
    """
    df.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key).saveAsTable(table)


def table_dates(spark: SparkSession, table: str, date_column: str) -> list[int]:
    """The table's date partitions, ascending, read from the catalog."""
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    out = []
    for r in rows:
        for part in r[0].split("/"):
            name, _, value = part.partition("=")
            if name == date_column:
                out.append(int(value))
    return sorted(set(out))


def publish_partition(df: DataFrame, table: str) -> None:
    """Write ``df`` into ``table``, replacing only the partitions it holds.

    A dynamic overwrite stages the files and swaps each partition in at job
    commit: a stopped write leaves the previous state, and a rerun replaces
    rather than duplicates.
    """
    spark = df.sparkSession
    columns = spark.table(table).columns
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "dynamic")
    try:
        df.select(*columns).write.insertInto(table, overwrite=True)
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def drop_partition(spark: SparkSession, table: str, date_column: str, value: int) -> None:
    """Remove one date from a managed partitioned table, files included.
    Dropping an absent date changes nothing."""
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({date_column} = {int(value)})")
