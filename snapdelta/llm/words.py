"""Word and window keys of whole texts, computed on Arrow buffers with numpy.

A word key is a 64-bit hash of the word's UTF-8 bytes; a window key is a
64-bit hash of consecutive word keys. Equal words and windows have equal keys
everywhere, so keys can be shuffled in place of text. Separators are ASCII in
every word rule used here, so scanning bytes equals scanning characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)
_BYTE_KEYS = np.random.default_rng(2718281828).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class WordRule(NamedTuple):
    """Which bytes belong to words, and the key of each byte."""

    inside: np.ndarray
    byte_keys: np.ndarray


def word_rule(separators: bytes, fold_case: bool) -> WordRule:
    """Words are runs of bytes outside ``separators``; ``fold_case`` reads A-Z as a-z."""
    inside, keys = np.ones(256, dtype=bool), _BYTE_KEYS.copy()
    if fold_case:
        keys[65:91] = keys[97:123]
    inside[np.frombuffer(separators, dtype=np.uint8)] = False
    return WordRule(inside, keys)


_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Words end at white space; case counts.
SPACED = word_rule(_SPACE, fold_case=False)
#: Words end at white space; A-Z equals a-z.
SPACED_FOLDED = word_rule(_SPACE, fold_case=True)
#: Words are runs of ASCII letters, digits and all other characters above ASCII; A-Z equals a-z.
ALNUM_FOLDED = word_rule(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), fold_case=True)
#: Lines end at a line feed.
LINES = word_rule(b"\n", fold_case=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, at least ``n`` of each."""
    known = _powers.get(int(base))
    if known is None or len(known[0]) < n:
        size = max(n, SLICE_BYTES) + 1
        tables = []
        for b in (int(base), pow(int(base), -1, 2**64)):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        known = _powers[int(base)] = (tables[0], tables[1])
    return known


def span_keys(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: np.uint64) -> np.ndarray:
    """Position-free polynomial hash of ``values[start:end]`` for each span."""
    power, inverse = _power_tables(base, len(values))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """Words of consecutive rows. Row ``i`` has the words ``first[i]:first[i + 1]``;
    ``start`` and ``end`` are byte positions in ``data``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    keys: np.ndarray
    data: np.ndarray


def scan_words(data: np.ndarray, bounds: np.ndarray, rule: WordRule) -> Words:
    """Find and hash the words of the rows ``data[bounds[i]:bounds[i + 1]]``."""
    data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
    edge = np.zeros(len(data) + 2, dtype=bool)
    edge[1:-1] = inside = rule.inside[data]
    opens, closes = inside & ~edge[:-2], inside & ~edge[2:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    keys, a = np.empty(len(start), dtype=np.uint64), 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(end, start[a] + SLICE_BYTES, side="right")))
        low, high = start[a], end[b - 1]
        keys[a:b] = span_keys(rule.byte_keys[data[low:high]], start[a:b] - low, end[a:b] - low, _BASE)
        a = b
    return Words(np.searchsorted(start, bounds), start, end, keys, data)


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``SLICE_BYTES``; NULL reads as empty.

    Yields (first row, end row, bytes, row bounds in those bytes)."""
    column = pc.fill_null(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + SLICE_BYTES, side="right")) - 1)
        yield a, b, data, bounds[a : b + 1]
        a = b


def window_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """Key of every run of ``length`` consecutive word keys (across rows too)."""
    if len(keys) < length:
        return np.empty(0, dtype=np.uint64)
    start = np.arange(len(keys) - length + 1)
    return span_keys(keys, start, start + length, _STEP)


def window_starts(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions at which a whole window fits into its row, and the row of each."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - (ends - counts)[rows] + first[:-1][rows], rows
