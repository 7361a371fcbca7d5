"""Refreshing the baseline continuously as published rows land.

Rows are read from the landing folder as a stream in load order.  Each
micro-batch is landed in the current table (a catalog table partitioned by
``data``, so its dates are listed without reading it) and then:

* a date is *closed* once rows of a later date have landed (the next weekly
  snapshot has begun) or, with ``close_after``, once the newest load time
  seen reaches the date's first load time plus ``close_after`` (an
  event-time watermark over the dates not yet refreshed, read by partition);
  every closed date newer than the baseline is refreshed, oldest first, with
  the restartable batch refresh step;
* late rows of a date the baseline already holds as its newest copy are
  republished into that baseline date, so the baseline stays an exact copy,
  and what they change is kept as a correction of that date's audit.

The streaming checkpoint makes each batch count once; a batch replayed after
a failure overwrites the partitions it landed before (idempotent landing),
and the refresh journal makes an interrupted refresh resume where it
stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapdelta.plans.refresh import Baseline, correct_newest, refresh_step, resume
from snapdelta.sources.parquet import publish_partition, table_dates
from snapdelta.streaming.ingest import landing_stream

DATE = "data"
LOADED = "ts_carga"
BATCH = "_batch"


def _land(batch: DataFrame, current_table: str, batch_id: int) -> list[int]:
    """Write one micro-batch into the current table under its own
    ``(data, _batch)`` partitions.  A replayed batch overwrites exactly its
    own partitions, so landing is idempotent."""
    landed = batch.withColumn(BATCH, F.lit(int(batch_id)))
    if not batch.sparkSession.catalog.tableExists(current_table):
        landed.where(F.lit(False)).write.format("parquet").partitionBy(DATE, BATCH).saveAsTable(current_table)
    publish_partition(landed, current_table)
    return sorted(r[0] for r in batch.select(DATE).distinct().collect())


def read_current(spark: SparkSession, current_table: str) -> DataFrame:
    """The current table built from landed micro-batches."""
    return spark.table(current_table).drop(BATCH)


def refresh_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    current_table: str,
    target: Baseline,
    close_after: dt.timedelta | None = None,
) -> None:
    """Land one micro-batch and refresh what it closes (see module doc)."""
    batch.persist()
    try:
        landed = _land(batch, current_table, batch_id)
    finally:
        batch.unpersist()
    current = read_current(spark, current_table)
    resume(spark, current, target)
    if not landed:
        return
    base = table_dates(spark, target.table, DATE)
    if base and base[-1] in landed:
        correct_newest(spark, current, target, int(batch_id))
    known = table_dates(spark, current_table, DATE)
    closed = {d for d in known if d < known[-1]}
    if close_after is not None and base:
        closed |= _closed_by_time(current.where(F.col(DATE) >= base[-1]), close_after)
    for d in sorted(closed):
        if base and d > base[-1]:
            refresh_step(spark, current, target, d)
            base = table_dates(spark, target.table, DATE)


def _closed_by_time(pending: DataFrame, close_after: dt.timedelta) -> set[int]:
    """Dates whose first load lies at least ``close_after`` before the newest
    load time seen among ``pending`` rows (an event-time watermark)."""
    firsts = pending.groupBy(DATE).agg(F.min(LOADED).alias("first"), F.max(LOADED).alias("newest")).collect()
    marks = [r["newest"] for r in firsts if r["newest"] is not None]
    if not marks:
        return set()
    mark = max(marks)
    return {r[DATE] for r in firsts if r["first"] is not None and r["first"] + close_after <= mark}


def start_continuous_refresh(
    spark: SparkSession,
    landing_dir: str,
    current_table: str,
    target: Baseline,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    close_after: dt.timedelta | None = None,
) -> StreamingQuery:
    """Start the continuous refresh over ``landing_dir``; ``close_after``
    turns on closing dates by load time (see module doc)."""
    rows = landing_stream(spark, landing_dir, files_per_batch=files_per_batch)
    writer = rows.writeStream.foreachBatch(
        lambda b, i: refresh_batch(spark, b, i, current_table, target, close_after)
    ).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
