"""Correcting feeds that were sent before all rows had landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.entities import ROOT, Entity
from snapdelta.functions.compare import any_differs, nulls_last_struct
from snapdelta.functions.dates import is_calendar_date
from snapdelta.session import fresh_dir
from snapdelta.sources import tables
from snapdelta.sources.parquet import write_parquet_table

DATE = "anomesdia"
LOADED = "ts_carga"
# A date's feed is sent at 08:00 UTC on the next day.
SENT_AFTER = dt.timedelta(days=1, hours=8)


def _sent_at(date: str, sent_after: dt.timedelta) -> int:
    """When the feed of ``date`` was sent, in microseconds since 1970."""
    sent = dt.datetime.strptime(date, "%Y%m%d").replace(tzinfo=dt.timezone.utc) + sent_after
    return (sent - dt.datetime.fromtimestamp(0, dt.timezone.utc)) // dt.timedelta(microseconds=1)


def feed_sides(arrivals: DataFrame, sent_after: dt.timedelta = SENT_AFTER) -> DataFrame:
    """Which feeds each date's rows take part in, one row per date, feed and side.

    ``in_right`` tells whether the right feed uses the date there. The sent feed
    uses its rows loaded up to ``sent_until``, none if that is NULL. Both feeds
    compare with the greatest earlier date that they know, so these may differ.
    """
    loaded = arrivals.where(is_calendar_date(DATE)).groupBy(DATE).agg(F.min(F.unix_micros(LOADED)).alias("first")).collect()
    firsts, sides = {r[DATE]: r["first"] for r in loaded}, []
    for day in sorted(firsts):
        until = _sent_at(day, sent_after)
        earlier = [d for d in firsts if d < day]
        right = max(earlier, default=None)
        sent = max((d for d in earlier if firsts[d] is not None and firsts[d] <= until), default=None)
        sides.append((day, int(day), True, right is not None, until if sent else None))
        sides += [(d, int(day), False, d == right, until if d == sent else None) for d in {right, sent} - {None}]
    return arrivals.sparkSession.createDataFrame(
        sides, f"{DATE} string, snapshot_date int, is_last boolean, in_right boolean, sent_until bigint")


def corrections_of(arrivals: DataFrame, entity: Entity = ROOT, sent_after: dt.timedelta = SENT_AFTER) -> DataFrame:
    """Rows of the sent delta feeds that late rows have made missing (``add``),
    needless (``withdraw``) or wrong (``change``, NULL being a value).

    One aggregate builds both feeds of every date. Values are the right feed's,
    for ``withdraw`` the sent one's. Rows without a load time count as late.
    """
    # One row per date and feed, so the list of sides is as short as the calendar.
    rows = arrivals.where(entity.filter_condition()).join(F.broadcast(feed_sides(arrivals, sent_after)), DATE)
    known, survivor = F.unix_micros(LOADED) <= F.col("sent_until"), nulls_last_struct(entity.values)
    images = {
        f"{feed}_{side}": F.min(F.when(used & at, survivor)).alias(f"{feed}_{side}")
        for feed, used in (("right", F.col("in_right")), ("sent", known))
        for side, at in (("last", F.col("is_last")), ("prev", ~F.col("is_last")))
    }
    paired = rows.groupBy("snapshot_date", entity.key).agg(*images.values())

    def sent_row(feed: str) -> Column:
        last, prev = F.col(f"{feed}_last"), F.col(f"{feed}_prev")
        changed = prev.isNull() | F.col(entity.key).isNull() | any_differs([(last[c], prev[c]) for c in entity.tracked])
        return F.when(last.isNotNull() & changed, last).alias(feed)

    feeds = paired.select("snapshot_date", entity.key, sent_row("right"), sent_row("sent"))
    right, sent = F.col("right"), F.col("sent")
    correction = (
        F.when(right.isNull() & sent.isNotNull(), "withdraw").when(right.isNotNull() & sent.isNull(), "add")
        .when(any_differs([(right[c], sent[c]) for c in entity.values], null_safe=True), "change")
    )
    shown = F.coalesce(right, sent)
    return feeds.select("snapshot_date", entity.key, correction.alias("correction"), *[shown[c].alias(c) for c in entity.values]).where("correction IS NOT NULL")


def late_counts(arrivals: DataFrame, sent_after: dt.timedelta = SENT_AFTER) -> DataFrame:
    """Per date, how many rows were loaded after its feed was sent."""
    midnight = F.to_timestamp(F.concat(DATE, F.lit(" +0000")), "yyyyMMdd Z")
    late = F.coalesce(F.col(LOADED) > midnight + F.lit(sent_after), F.lit(True))
    return arrivals.where(is_calendar_date(DATE)).groupBy(F.col(DATE).cast("int").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))


def feed_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections of all company feeds sent so far. A report of the late rows per date is written beside them."""
    arrivals, out = tables.arrivals(spark, tables_dir), fresh_dir(spark, "corrections")
    write_parquet_table(late_counts(arrivals), f"{out}/late_rows")
    write_parquet_table(corrections_of(arrivals), f"{out}/corrections")
    return spark.read.parquet(f"{out}/corrections")
