"""Publishing companies' changes while a snapshot is still landing.

Each company's images, one per date, are stored by batch. A batch of landed
rows adds to them and sends out only what it changes: new changes, replacements,
and withdrawals of changes that late rows have made wrong. The published changes
therefore depend on the rows alone, not on their order. Only companies with rows
in the batch are compared, each over all its dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapdelta.entities import MESH_ROOT
from snapdelta.functions.compare import any_differs, nulls_last_struct
from snapdelta.operators.dedup import dedup_by_key
from snapdelta.streaming.ingest import landing_stream

DATE, KEY = "data", MESH_ROOT.key
VALUES = MESH_ROOT.values
IMAGES = f"{DATE} int, {KEY} string, " + ", ".join(f"{c} string" for c in VALUES)
SCHEMA = f"{DATE} int, {KEY} string, acao string, previous_date int, " + ", ".join(f"{c} string" for c in VALUES)
COLUMNS = [DATE, KEY, "acao", "previous_date", *VALUES]


def _change(image: Column, before: Column, start_date: int) -> Column:
    """What an image after ``start_date`` changes: action, date of the image before, and values; NULL if nothing.

    A first image is an insert (``I``). A later one is a change (``A``) if a tracked
    value differs from the image before; NULL differs from nothing."""
    def change(action: str, date: Column) -> Column:
        return F.struct(F.lit(action).alias("acao"), date.cast("int").alias("previous_date"), *[image[c].alias(c) for c in VALUES])

    differs = any_differs([(image[c], before["image"][c]) for c in MESH_ROOT.tracked])
    later = image.isNotNull() & (F.col(DATE) > start_date)
    return F.when(later & before.isNull(), change("I", F.lit(None))).when(later & differs, change("A", before[DATE]))


def changes_of_batch(images: DataFrame, number: int, start_date: int) -> DataFrame:
    """What batch ``number`` changes, from the images of all batches up to it. A row
    without ``acao`` withdraws the change that was published for its company and date."""
    touched = images.where(F.col("batch") == number).select(KEY).distinct()
    image, known = nulls_last_struct(VALUES), F.col("batch") < number
    dated = images.where(F.col("batch") <= number).join(touched, KEY, "left_semi").groupBy(KEY, DATE).agg(
        F.min(image).alias("now"), F.min(F.when(known, image)).alias("was"))
    earlier = Window.partitionBy(KEY).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)

    def change(side: str) -> Column:
        return _change(F.col(side), F.col(f"{side}_before"), start_date)

    def before(side: str) -> Column:
        return F.last(F.when(F.col(side).isNotNull(), F.struct(DATE, F.col(side).alias("image"))), ignorenulls=True).over(earlier)

    followed = dated.withColumns({"now_before": before("now"), "was_before": before("was")})
    news = followed.select(DATE, KEY, change("now").alias("right"), change("was").alias("published"))
    return news.where(~F.col("right").eqNullSafe(F.col("published"))).select(DATE, KEY, "right.*")


def publish_changes(rows: DataFrame, number: int, start_date: int, images_dir: str, changes_dir: str) -> None:
    """Store the images of a batch of published rows, then write what they change."""
    used = rows.where(F.col(KEY).isNotNull() & (F.col(DATE) >= start_date)).select(DATE, KEY, *VALUES)
    dedup_by_key(used, [DATE, KEY], VALUES).write.mode("overwrite").parquet(f"{images_dir}/batch={number}")
    images = rows.sparkSession.read.schema(f"{IMAGES}, batch bigint").parquet(images_dir)
    changes_of_batch(images, number, start_date).write.mode("overwrite").parquet(f"{changes_dir}/batch={number}")


def start_change_stream(
    spark: SparkSession, baseline_dir: str, landing_dir: str, start_date: int, changes_dir: str, checkpoint_dir: str,
    available_now: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Publish the changes of rows landing in ``landing_dir`` to ``changes_dir``.

    The rows of ``baseline_dir`` dated ``start_date`` are the state to start from;
    landed rows up to that date are ignored. Each batch writes a folder of its own,
    so a batch repeated after a failure replaces what it wrote before. The images
    are kept beside the checkpoint's own files.
    """
    start = landing_stream(spark, baseline_dir).where(F.col(DATE) == start_date)
    landed = landing_stream(spark, landing_dir, files_per_batch=files_per_batch).where(F.col(DATE) > start_date)
    writer = start.unionByName(landed).writeStream.foreachBatch(
        lambda batch, number: publish_changes(batch, number, start_date, f"{checkpoint_dir}/images", changes_dir)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_changes(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The changes as they stand: the last word on each company and date, without withdrawn ones."""
    sent = spark.read.schema(f"{SCHEMA}, batch bigint").parquet(changes_dir)
    rest = [c for c in COLUMNS if c not in (DATE, KEY)]
    last = sent.groupBy(DATE, KEY).agg(F.max_by(F.struct(*rest), "batch").alias("last"))
    return last.where("last.acao IS NOT NULL").select(DATE, KEY, "last.*")
