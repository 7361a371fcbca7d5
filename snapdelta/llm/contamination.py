"""Finding benchmark passages in documents with a prefix-filtered set join.

Every benchmark item is cut into windows of ``window`` consecutive words (a
shorter item is one window). A document can only contain a window if it
contains the window's rarest word, so documents are matched on that word alone.
Its place in the window bounds where the window can start and end; what is left
is compared in full.

Windows are cut on the executors. Only different ones are shipped to all tasks, as
a few numbers each, and the items that hold a found window come from a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.tables import map_batches, stored
from snapdelta.llm.words import ALNUM_FOLDED, scan_words, text_slices, window_keys, window_starts

WINDOW = 13
#: Benchmark text shipped to the executors at once; a larger benchmark is matched block by block.
BLOCK_CHARS = 16_000_000
#: A document is contaminated when hits make up at least one word in so many.
WORDS_PER_HIT = 20


class _Lookup:
    """Position of each 64-bit key in a sorted list, or -1; a bit table sorts out most keys first."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = np.zeros(1 << 20, dtype=bool)
        self.bits[keys & np.uint64((1 << 20) - 1)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``keys`` that are listed, and the list index of each."""
        at = np.flatnonzero(self.bits[keys & np.uint64((1 << 20) - 1)])
        if not len(at) or not len(self.keys):
            return at[:0], at[:0]
        index = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        same = self.keys[index] == keys[at]
        return at[same], index[same]


def _count_words(vocabulary):
    def convert(batch: pa.RecordBatch):
        lookup = _Lookup(vocabulary.value)
        counts = np.zeros(len(lookup.keys), dtype=np.int64)
        for _, _, data, bounds in text_slices(batch.column(0)):
            counts += np.bincount(lookup.find(scan_words(data, bounds, ALNUM_FOLDED).keys)[1], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield [pa.array(seen), pa.array(counts[seen])]

    return convert


def _match(windows):
    def convert(batch: pa.RecordBatch):
        token, first, offset, length, key = windows.value
        lookup = _Lookup(token)
        for a, b, data, bounds in text_slices(batch.column(1)):
            words = scan_words(data, bounds, ALNUM_FOLDED)
            at, index = lookup.find(words.keys)
            many = first[index + 1] - first[index]
            ends = np.cumsum(many)
            window = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - many - first[index], many)
            start = np.repeat(at, many) - offset[window]
            row = np.repeat(np.searchsorted(words.first, at, side="right") - 1, many)
            fits = (start >= words.first[row]) & (start + length[window] <= words.first[row + 1])
            window, start, row = window[fits], start[fits], row[fits]
            same = np.zeros(len(window), dtype=bool)
            for n in np.unique(length[window]):
                own = np.flatnonzero(length[window] == n)
                same[own] = window_keys(words.keys, n)[start[own]] == key[window[own]]
            window, start, row = window[same], start[same], row[same]
            edges = np.zeros(len(words.keys) + 1, dtype=np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + length[window], -1)
            hit = np.flatnonzero(np.cumsum(edges)[:-1])
            cuts = np.searchsorted(hit, words.first)
            hit -= np.repeat(words.first[:-1], np.diff(cuts))
            order = np.lexsort((key[window], row))
            row, found = row[order], key[window[order]]
            new = np.ones(len(row), dtype=bool)
            new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
            row, found = row[new], found[new]
            yield [
                batch.column(0).slice(a, b - a),
                pa.array(np.diff(words.first)),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hit)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(b - a + 1)), pa.int32()), pa.array(found.view(np.int64))),
            ]

    return convert


def _spans(first: np.ndarray, window: int):
    """Windows of rows of words: (starts, rows, length) for each length. A row of fewer words is one window."""
    yield *window_starts(first, window), window
    counts = np.diff(first)
    for n in np.unique(counts[(counts > 0) & (counts < window)]):
        rows = np.flatnonzero(counts == n)
        yield first[rows], rows, int(n)


def _vocabulary(batch: pa.RecordBatch):
    words = [scan_words(data, bounds, ALNUM_FOLDED).keys for _, _, data, bounds in text_slices(batch.column(0))]
    yield [pa.array(np.unique(np.concatenate(words)).view(np.int64) if words else np.empty(0, dtype=np.int64))]


def _item_windows(window: int):
    """Each item with the keys of its windows."""
    def convert(batch: pa.RecordBatch):
        for a, _, data, bounds in text_slices(batch.column(1)):
            words = scan_words(data, bounds, ALNUM_FOLDED)
            for starts, rows, n in _spans(words.first, window):
                if len(starts):
                    yield [batch.column(0).take(pa.array(a + rows)), pa.array(window_keys(words.keys, n)[starts].view(np.int64))]

    return convert


def _rarest_words(counted, window: int):
    """Key and length of each window, and its rarest word with its place."""
    def convert(batch: pa.RecordBatch):
        vocabulary, counts = counted.value
        for _, _, data, bounds in text_slices(batch.column(0)):
            words = scan_words(data, bounds, ALNUM_FOLDED)
            rarity = counts[np.searchsorted(vocabulary, words.keys)]
            for starts, _, n in _spans(words.first, window):
                if len(starts):
                    offset = np.lib.stride_tricks.sliding_window_view(rarity, n)[starts].argmin(axis=1)
                    columns = window_keys(words.keys, n)[starts], words.keys[starts + offset]
                    yield [*[pa.array(c.view(np.int64)) for c in columns], pa.array(offset), pa.array(np.full(len(starts), n))]

    return convert


def _match_block(docs: DataFrame, texts: DataFrame, kind: str, window: int) -> DataFrame:
    """Hit word positions and found windows of every document for one block of item texts."""
    sc = docs.sparkSession.sparkContext
    found = map_batches(texts, "word bigint", _vocabulary).distinct().toArrow().column("word").to_numpy()
    vocabulary = np.sort(found.view(np.uint64))
    counts = np.zeros(len(vocabulary), dtype=np.int64)
    counted = map_batches(docs.select("text"), "word bigint, n bigint", _count_words(sc.broadcast(vocabulary))).groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts[counted.column("word").to_numpy()] = counted.column("n").to_numpy()
    rarest = map_batches(texts, "key bigint, token bigint, offset bigint, length bigint", _rarest_words(sc.broadcast((vocabulary, counts)), window))
    windows = rarest.dropDuplicates(["key"]).toArrow()
    key, token = (windows.column(c).to_numpy().view(np.uint64) for c in ("key", "token"))
    order = np.argsort(token, kind="stable")
    tokens, first = np.unique(token[order], return_index=True)
    shipped = (tokens, np.append(first, len(order)), windows.column("offset").to_numpy()[order], windows.column("length").to_numpy()[order], key[order])
    return map_batches(docs, f"id {kind}, n_words bigint, hits array<bigint>, windows array<bigint>", _match(sc.broadcast(shipped)))


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return per row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside
    any occurrence of an item's window), ``items`` (ids of the items with an
    occurring window) and ``contaminated`` (hits are at least one word in
    twenty).

    Words are runs of ASCII letters, digits and all characters above ASCII;
    A-Z equals a-z. NULL and empty texts have no words, on either side. An item
    without an id still marks words but is not listed; rows sharing an item id
    are listed once. Other columns are ignored. A benchmark of more than
    ``block_chars`` characters is matched in blocks, and then rows sharing a
    document id are one document.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    kind, item_kind = docs.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    texts = items.select("text").where("text != ''").distinct()
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    found = None
    for k in range(blocks):
        part = _match_block(docs, texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k), kind, window)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        together = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "windows")]
        found = found.groupBy("id").agg(F.max("n_words").alias("n_words"), *together)
    n_hit = F.size("hits").cast("bigint").alias("n_hit")
    found = stored(found.select(F.monotonically_increasing_id().alias("row"), "id", "n_words", n_hit, "windows"), "passages")
    holders = map_batches(items.dropna(), f"item {item_kind}, key bigint", _item_windows(window)).distinct()
    named = found.select("row", F.explode("windows").alias("key")).join(holders, "key").groupBy("row").agg(F.collect_set("item").alias("items"))
    out = found.join(named, "row", "left")
    return out.select(
        F.col("id").alias(id_col), "n_words", "n_hit", F.coalesce("items", F.array().cast(f"array<{item_kind}>")).alias("items"),
        ((F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
