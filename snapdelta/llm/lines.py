"""Removing repeated runs of lines with a suffix array built by prefix doubling.

The lines of all documents are read as sequences of line ids, and every line
starts a suffix. Suffixes are ranked by their first line, then by their first
two, four and so on: the rank over twice the length follows from the rank of
the suffix and the rank of the one that starts where its known part ends.
Suffixes with equal rank over ``run`` lines are an interval of the suffix array
whose longest common prefix has at least ``run`` lines. The first suffix of each
interval stays, and the lines that the others share with it go. Neighbouring
intervals add up to the maximal repeated runs.

Fewer lines count too if they hold enough words. Their intervals come from the
ranks on the way to ``run`` lines: two equal ranks over two lines, one line
apart, are an equal run of three.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.llm.tables import map_batches, stored
from snapdelta.llm.words import LINES, SPACED, Words, scan_words, text_slices

#: A run of so many lines counts as repeated, whatever its length.
RUN = 4
#: A run of fewer lines counts if it has so many words.
RUN_WORDS = 50


def _enough_lines(lines: Words, run: int, words: int) -> np.ndarray:
    """For each line, how many lines from there on make a run that counts."""
    inside = SPACED.inside[lines.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[lines.start] = inside[lines.start]  # the text before may end without a line feed
    total = np.concatenate([[0], np.cumsum(begins)])
    before = np.concatenate([[0], np.cumsum(total[lines.end] - total[lines.start])])
    line, last = np.arange(len(lines.keys)), np.repeat(lines.first[1:], np.diff(lines.first))
    enough = np.full(len(line), run, dtype=np.int64)
    for n in range(run - 1, 0, -1):
        end = np.minimum(line + n, last)
        enough[(line + n <= last) & (before[end] - before[line] >= words)] = n
    return enough


def _line_ids(run: int, words: int):
    def convert(batch: pa.RecordBatch):
        for a, _, data, bounds in text_slices(batch.column(1)):
            lines = scan_words(data, bounds, LINES)
            counts = np.diff(lines.first)
            place = np.arange(len(lines.keys)) - np.repeat(lines.first[:-1], counts)
            rows = a + np.repeat(np.arange(len(counts)), counts)
            yield [batch.column(0).take(pa.array(rows)), pa.array(place), pa.array(_enough_lines(lines, run, words)), pa.array(lines.keys.view(np.int64))]

    return convert


def _followed(suffixes: DataFrame, step: int) -> DataFrame:
    """Replace ``rank`` by ``head``, and add the rank ``step`` lines later as ``next``."""
    after = suffixes.select("id", (F.col("place") - step).alias("place"), F.col("rank").alias("next"))
    return suffixes.withColumnRenamed("rank", "head").join(after, ["id", "place"])


def _ranked(suffixes: DataFrame) -> DataFrame:
    """Replace (``head``, ``next``) by ``rank``: how many suffixes have a smaller pair.

    Pairs are counted first, so a pair shared by many suffixes is one row. The
    counts are sorted by range and summed inside each range; only one total per
    range reaches the driver. Suffixes whose pair is unique are dropped: they
    repeat nothing."""
    pairs = suffixes.groupBy("head", "next").agg(F.count(F.lit(1)).alias("n"))
    pairs = stored(pairs.repartitionByRange("head", "next").withColumn("range", F.spark_partition_id()), "line-pairs")
    before, total = [], 0
    for number, size in sorted(pairs.groupBy("range").agg(F.sum("n")).collect()):
        before.append((number, total))
        total += size
    starts = suffixes.sparkSession.createDataFrame(before, "range int, before bigint")
    inside = F.sum("n").over(Window.partitionBy("range").orderBy("head", "next").rowsBetween(Window.unboundedPreceding, -1))
    ranks = pairs.withColumn("inside", F.coalesce(inside, F.lit(0))).where("n > 1").join(F.broadcast(starts), "range")
    ranks = stored(ranks.select("head", "next", (F.col("before") + F.col("inside")).alias("rank")), "line-ranks")
    return stored(suffixes.join(ranks, ["head", "next"]).select("id", "place", "enough", "rank"), "suffixes")


def _drop(batch: pa.RecordBatch):
    """Cut the marked lines, with their line feeds, out of each text."""
    n_lines, n_removed, kept = [], [], []
    for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
        lines, place, out, gone = (text or "").split("\n"), 0, [], set(places or ())
        for line in lines:
            if not line or place not in gone:
                out.append(line)
            place += bool(line)
        n_lines.append(place)
        n_removed.append(len(gone))
        kept.append("\n".join(out))
    yield [batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = RUN, words: int = RUN_WORDS) -> DataFrame:
    """Return per row of ``docs``: its id, ``n_lines``, ``n_removed`` and ``kept``.

    Lines are compared exactly; empty lines are skipped and stay. A run is
    ``run`` or more consecutive lines of one document, or fewer lines that have
    ``words`` or more words between white space. The copy that stays is the
    one with the smallest id and place, also inside one document, so a line that
    repeats itself over and over stays once. A NULL or empty text has no lines. A
    row without an id is neither a copy nor a first copy. Rows sharing an id are
    one document's lines twice over and lose the same lines. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    lines = map_batches(docs.where("id IS NOT NULL"), f"id {kind}, place bigint, enough bigint, head bigint", _line_ids(run, words))
    suffixes = _ranked(lines.withColumn("next", F.lit(0).cast("bigint")))
    runs, known = [], 1

    def add(found: DataFrame, length: int) -> None:
        runs.append(found.where(F.col("enough") <= length).select("id", "place", F.lit(length).alias("length"), "head", "next"))

    while True:
        add(suffixes.select("id", "place", "enough", F.col("rank").alias("head"), F.lit(0).cast("bigint").alias("next")), known)
        if known >= run:
            break
        step = min(known, run - known)
        for more in range(1, step):
            add(_followed(suffixes, more), known + more)
        suffixes = _ranked(_followed(suffixes, step))
        known += step
    here, same = F.struct("id", "place"), ["length", "head", "next"]
    equal = reduce(DataFrame.unionByName, runs)
    first = equal.groupBy(*same).agg(F.min(here).alias("first"), F.max(here).alias("last")).where("first < last").drop("last")
    later = equal.join(stored(first, "first-runs"), same).where(here > F.col("first"))
    covered = later.select("id", F.explode(F.sequence("place", F.col("place") + F.col("length") - 1)).alias("place"))
    gone = covered.groupBy("id").agg(F.collect_set("place").alias("places"))
    out = map_batches(docs.join(gone, "id", "left").select("id", "text", "places"), f"id {kind}, n_lines bigint, n_removed bigint, kept string", _drop)
    return out.withColumnRenamed("id", id_col)
