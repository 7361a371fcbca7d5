"""Removing passages that repeat across documents, by level-wise doubling.

A window is ``window`` consecutive words of one document. A word is removed
when some window covering it also starts in a document with a smaller id, so
the first copy of every passage stays.

Windows are compared at two lengths. First, each window is represented by the
smallest key among the half-length windows inside it. That choice depends only
on the words, so equal windows have equal representatives, and one
representative serves about a dozen neighbouring windows. Only where a
half-length window repeats in another document is the text extended to the
full length and compared there. A longer repeat needs no further doubling: its
full-length windows already cover it. A document that repeats an earlier one
word for word is removed whole, so its windows need no comparing.

Keys are 64-bit hashes. Two different windows share one with probability 2^-64.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.tables import map_batches, stored
from snapdelta.llm.words import SPACED, scan_words, span_keys, text_slices, window_keys, window_starts

WINDOW = 50
#: Base of the keys of whole texts, which keeps them apart from window keys.
_WHOLE = np.uint64(0x9FB21C651E98DF25)


def _representatives(keys: np.ndarray, window: int) -> np.ndarray:
    """For every run of ``window`` words, the smallest key of its half-length windows."""
    half = (window + 1) // 2
    low, span, width = window_keys(keys, half), window - half + 1, 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span and len(low):
        low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
    return low


def _distinct(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, key) pairs."""
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])
    return rows[new], keys[new]


def _half_keys(window: int):
    def convert(batch: pa.RecordBatch):
        for a, _, data, bounds in text_slices(batch.column(1)):
            words = scan_words(data, bounds, SPACED)
            starts, rows = window_starts(words.first, window)
            low = _representatives(words.keys, window)[starts]
            new = np.ones(len(low), dtype=bool)
            new[1:] = (low[1:] != low[:-1]) | (rows[1:] != rows[:-1])
            rows, low = _distinct(rows[new], low[new])
            long = np.flatnonzero(np.diff(words.first) >= window)
            whole = span_keys(words.keys, words.first[long], words.first[long + 1], _WHOLE)
            rows, keys = np.concatenate([rows, long]), np.concatenate([low, whole])
            yield [batch.column(0).take(pa.array(a + rows)), pa.array(keys.view(np.int64)), pa.array(np.arange(len(rows)) >= len(low))]

    return convert


def _members(values: np.ndarray, rows: np.ndarray, lists: pa.ListArray, a: int, b: int) -> np.ndarray:
    """Which ``values`` occur in the list of their row; rows are numbered from ``a``."""
    out = np.zeros(len(values), dtype=bool)
    cuts = np.searchsorted(rows, np.arange(b - a + 1))
    offsets = lists.offsets.to_numpy()
    wanted = lists.values.to_numpy(zero_copy_only=False).astype(np.int64, copy=False).view(np.uint64)
    for i in range(b - a):
        low, high = offsets[a + i], offsets[a + i + 1]
        if high > low:
            out[cuts[i] : cuts[i + 1]] = np.isin(values[cuts[i] : cuts[i + 1]], wanted[low:high])
    return out


def _window_keys(window: int):
    def convert(batch: pa.RecordBatch):
        for a, b, data, bounds in text_slices(batch.column(1)):
            words = scan_words(data, bounds, SPACED)
            starts, rows = window_starts(words.first, window)
            near = _members(_representatives(words.keys, window)[starts], rows, batch.column(2), a, b)
            rows, keys = _distinct(rows[near], window_keys(words.keys, window)[starts[near]])
            yield [batch.column(0).take(pa.array(a + rows)), pa.array(keys.view(np.int64))]

    return convert


def _cut(window: int):
    def convert(batch: pa.RecordBatch):
        for a, b, data, bounds in text_slices(batch.column(1)):
            words = scan_words(data, bounds, SPACED)
            starts, rows = window_starts(words.first, window)
            hit = starts[_members(window_keys(words.keys, window)[starts], rows, batch.column(2), a, b)]
            edges = np.zeros(len(words.keys) + 1, dtype=np.int64)
            np.add.at(edges, hit, 1)
            np.add.at(edges, hit + window, -1)
            copies = pc.fill_null(batch.column(3).slice(a, b - a), False).to_numpy(zero_copy_only=False)
            kept = (np.cumsum(edges)[:-1] == 0) & ~np.repeat(copies, np.diff(words.first))
            removed = np.concatenate([[0], np.cumsum(~kept)])[words.first]
            texts = []
            for i in range(b - a):
                found = data[bounds[i] : bounds[i + 1]].tobytes().split()
                if removed[i + 1] > removed[i]:
                    found = compress(found, kept[words.first[i] : words.first[i + 1]])
                texts.append(b" ".join(found))
            yield [
                batch.column(0).slice(a, b - a),
                pa.array(np.diff(words.first)),
                pa.array(np.diff(removed)),
                pa.array(texts, type=pa.binary()).cast(pa.string()),
            ]

    return convert


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Return per row of ``docs``: its id, ``n_words``, ``n_removed`` and
    ``kept``, the words left over, joined by single spaces.

    Words are separated by ASCII white space and compared exactly. Windows are
    judged on the input, not on what is left. A NULL or empty text has no
    words. A document shorter than a window keeps everything, and so does a
    row without an id, which also never counts as a first copy. Rows sharing an
    id are copies of one document: none is earlier than the other. Other
    columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    halves = stored(map_batches(docs, f"id {kind}, key bigint, whole boolean", _half_keys(window)), "half-windows")
    shared = stored(_across(halves), "shared-half-windows")
    copy = F.col("whole") & (F.col("id") > F.col("earliest"))
    near = halves.join(shared, "key").groupBy("id").agg(
        F.max(copy).alias("copy"), F.collect_list(F.when(~F.col("whole"), F.col("key"))).alias("keys")
    )
    near = stored(near.select("id", "copy", F.when(~F.col("copy"), F.col("keys")).alias("keys")), "documents-to-compare")
    windows = map_batches(docs.join(near.where(~F.col("copy")), "id").select("id", "text", "keys"), f"id {kind}, key bigint", _window_keys(window))
    later = windows.join(_across(windows), "key").where(F.col("id") > F.col("earliest"))
    hits = later.groupBy("id").agg(F.collect_list("key").alias("keys"), F.lit(False).alias("copy"))
    hits = hits.unionByName(near.where("copy").select("id", "keys", "copy"))
    out = map_batches(docs.join(hits, "id", "left").select("id", "text", "keys", "copy"), f"id {kind}, n_words bigint, n_removed bigint, kept string", _cut(window))
    return out.withColumnRenamed("id", id_col)


def _across(keys: DataFrame) -> DataFrame:
    """Keys that occur in several documents, with the smallest id of each."""
    span = keys.groupBy("key").agg(F.min("id").alias("earliest"), F.max("id").alias("latest"))
    return span.where(F.col("earliest") < F.col("latest")).drop("latest")
