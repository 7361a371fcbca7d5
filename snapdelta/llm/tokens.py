"""Token files with random access: directly addressable codes.

A token id is cut into chunks of eight bits. The first level stores the lowest
chunk of every id; each further level stores the next chunk of only those ids
that have one. A bitmap per level marks the ids that continue, and a rank
directory counts the marks before each block of the bitmap. Together they give
the place of an id's next chunk, so any id is read in a few steps without
decoding its neighbours.

A token table is a Parquet folder, one row per segment of consecutive
documents in ascending id order. Writing through Spark leaves complete segments
only, also when executors are lost.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.llm.words import Words, mix, scan_words, text_slices, word_rule

#: Ids in a segment, unless one document is longer.
SEGMENT_IDS = 1 << 19
#: Words whose ids a Python worker remembers; beyond that it starts again.
KNOWN_WORDS = 1_000_000
#: Bits of a bitmap per entry of its rank directory.
RANK_BITS = 512
BETWEEN_SPACES = word_rule(b" ", fold_case=False)
_COUNTS = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)

SCHEMA = "part int, start bigint, doc_ids array<bigint>, lengths array<bigint>, codes binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """Store unsigned 32-bit ids as directly addressable codes."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))
        marks = _COUNTS[bits].reshape(-1, RANK_BITS // 8).sum(axis=1, dtype=np.uint32)
        directory = (np.cumsum(marks, dtype=np.uint32) - marks).astype("<u4")
        levels.append(struct.pack("<I", len(rest)) + directory.tobytes() + bits.tobytes() + rest.astype(np.uint8).tobytes())
        rest = rest[more] >> 8
    sizes = [len(level) for level in levels]
    return struct.pack(f"<I{len(sizes)}I", len(sizes), *sizes) + b"".join(levels)


def _levels(codes: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rank directory, bitmap and chunks of each level; nothing is copied."""
    n = struct.unpack_from("<I", codes)[0]
    at = 4 + 4 * n
    for size in struct.unpack_from(f"<{n}I", codes, 4):
        count = struct.unpack_from("<I", codes, at)[0]
        blocks = -(-count // RANK_BITS)
        bitmap = at + 4 + 4 * blocks
        chunks = bitmap + blocks * RANK_BITS // 8
        yield np.frombuffer(codes, "<u4", blocks, at + 4), np.frombuffer(codes, np.uint8, chunks - bitmap, bitmap), np.frombuffer(codes, np.uint8, count, chunks)
        at += size


def id_at(codes: bytes, position: int) -> int:
    """The id at one position, read without decoding others."""
    value, shift = 0, 0
    for directory, bitmap, chunks in _levels(codes):
        value |= int(chunks[position]) << shift
        byte, bit = divmod(position, 8)
        if not bitmap[byte] >> bit & 1:
            break
        block = position // RANK_BITS
        before = _COUNTS[bitmap[block * RANK_BITS // 8 : byte]].sum(dtype=np.int64) + int(_COUNTS[bitmap[byte] & ((1 << bit) - 1)])
        position, shift = int(directory[block]) + int(before), shift + 8
    return value


def decode_ids(codes: bytes) -> np.ndarray:
    """All ids of a segment."""
    levels = list(_levels(codes))
    out = np.empty(0, dtype=np.uint32)
    for _, bitmap, chunks in reversed(levels):
        values = chunks.astype(np.uint32)
        if len(out):
            values[np.flatnonzero(np.unpackbits(bitmap, count=len(chunks), bitorder="little"))] |= out << np.uint32(8)
        out = values
    return out


class _KnownWords:
    """Token ids of words, found by the words' 64-bit keys for many words at once."""

    def __init__(self) -> None:
        self.count, self.used = 0, 0
        self.keys = np.zeros(2 * KNOWN_WORDS, dtype=np.uint64)
        self.start, self.size = np.zeros(len(self.keys), dtype=np.int64), np.zeros(len(self.keys), dtype=np.int32)
        self.ids = np.zeros(1 << 16, dtype="<u4")

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(len(self.keys))).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1. A slot that is taken by another key leads to the next one."""
        slot, out, rest = self._slots(keys), np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        while len(rest):
            at = slot[rest]
            there = self.keys[at]
            same = there == keys[rest]
            out[rest[same]] = at[same]
            rest = rest[~same & (there != 0)]
            slot[rest] = (slot[rest] + 1) % len(self.keys)
        return out

    def add(self, keys: np.ndarray, ids: list[bytes | None]) -> None:
        """Store the ids of new words, all different; None stands for words without ids of their own."""
        size = np.array([-1 if i is None else len(i) // 4 for i in ids], dtype=np.int32)
        flat = np.frombuffer(b"".join(filter(None, ids)), dtype="<u4")
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(flat), dtype="<u4")])
        self.ids[self.used : self.used + len(flat)] = flat
        start = self.used + np.cumsum(np.maximum(size, 0)) - np.maximum(size, 0)
        self.used, self.count = self.used + len(flat), self.count + len(keys)
        slot, rest = self._slots(keys), np.arange(len(keys))
        while len(rest):
            free = rest[self.keys[slot[rest]] == 0]
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot[rest]] == keys[rest]  # of several new words for one slot, the last is in it
            done = rest[placed]
            self.start[slot[done]], self.size[slot[done]] = start[done], size[done]
            rest = rest[~placed]
            slot[rest] = (slot[rest] + 1) % len(self.keys)


class TextEncoder:
    """Token ids of texts as little-endian 32-bit integers.

    Byte-level tokenizers cut a text before every single space, so the words
    between single spaces are encoded once each and remembered. Texts in which
    a space stands next to other white space, and all texts of other
    tokenizers, are encoded as a whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        cut = parts.get("pre_tokenizer") or {}
        self.by_word = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space") and not parts.get("normalizer")
        size = self.tokenizer.get_vocab_size()
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.feed = self.whole("\n")
        self.forget()

    def forget(self) -> None:
        """Start again without any known words. Frequent ones are soon known again."""
        self.known = _KnownWords()
        self.after_space: dict[str, bytes] = {}
        self.opening: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def whole(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _opening(self, part: str) -> bytes:
        """Ids of a part that no space precedes."""
        if part not in self.opening:
            self.opening[part] = self.whole(part)
        return self.opening[part]

    def _learn(self, words: list[str]) -> list[bytes | None]:
        """Ids of words as they stand after a space; None for words that touch white space.

        Punctuation after letters, and a line feed after either, are always
        tokens of their own. So such a word is put together from its parts."""
        parts: list[tuple[str, str, str, str] | None] = []
        for word in words:
            if word[0].isspace() or word[-1].isspace():
                parts.append(None)
                continue
            line, feed, rest = word.partition("\n")
            letters = line.rstrip(punctuation)
            if len(letters) < len(word) and letters.isalpha() and not rest[:1].isspace():
                parts.append((letters, line[len(letters) :], feed, rest))
            else:
                parts.append((word, "", "", ""))
        plain = [w for w in {p[0] for p in parts if p} if w not in self.after_space]
        for i in range(0, len(plain), 64):
            some = plain[i : i + 64]
            ids = self._ids(" " + " ".join(some))
            cuts = [*(4 * np.flatnonzero(self.opens[ids])).tolist(), 4 * len(ids)]
            if len(cuts) == len(some) + 1:
                data = ids.tobytes()
                self.after_space.update((w, data[a:b]) for w, a, b in zip(some, cuts, cuts[1:]))
            else:
                self.after_space.update((w, self.whole(" " + w)) for w in some)
        return [
            p and self.after_space[p[0]] + (self._opening(p[1]) if p[1] else b"") + (self.feed + self._opening(p[3]) if p[2] else b"")
            for p in parts
        ]

    def _known(self, words: Words, keys: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """Slots of all words, after learning the new ones. ``opens`` marks first words of texts."""
        slots = self.known.find(keys)
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            new, where = np.unique(keys[missing], return_index=True)
            if self.known.count + len(new) > KNOWN_WORDS:
                self.forget()
                missing = np.arange(len(keys))
                new, where = np.unique(keys, return_index=True)
            where, data = missing[where], words.data.tobytes()
            texts = [data[a:b].decode() for a, b in zip(words.start[where].tolist(), words.end[where].tolist())]
            first = opens[where].tolist()
            after = iter(self._learn([t for t, f in zip(texts, first) if not f]))
            # No space comes before a first word, so only white space at its end matters.
            self.known.add(new, [(None if t[-1].isspace() else self.whole(t)) if f else next(after) for t, f in zip(texts, first)])
            slots = self.known.find(keys)
        return slots

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; NULL reads as empty."""
        if not self.by_word:
            return [self.whole(t or "") for t in texts.to_pylist()]
        out: list[bytes] = []
        for a, b, data, bounds in text_slices(texts):
            words = scan_words(data, bounds, BETWEEN_SPACES)
            n, opens = np.diff(words.first), np.zeros(len(words.keys), dtype=bool)
            opens[words.first[:-1][n > 0]] = True
            keys = np.maximum(np.where(opens, mix(words.keys), words.keys), 1)
            slots = self._known(words, keys, opens)
            size, begin = self.known.size[slots].astype(np.int64), self.known.start[slots]
            spaces = np.diff(np.concatenate([[0], np.cumsum(words.data == 32)])[bounds - bounds[0]])
            odd = (spaces != np.maximum(n - 1, 0)) | (np.diff(np.concatenate([[0], np.cumsum(size < 0)])[words.first]) > 0)
            size = np.maximum(size, 0)
            ends = np.cumsum(size)
            ids = self.known.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + size, size)].tobytes()
            cuts = 4 * np.concatenate([[0], ends])[words.first]
            out += [self.whole(texts[a + i].as_py()) if odd[i] else ids[cuts[i] : cuts[i + 1]] for i in range(b - a)]
        return out


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    """One encoder per Python worker, so that tasks share the remembered words."""
    return TextEncoder(definition)


def _segments(definition, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(definition.value), TaskContext.get().partitionId(), 0
        end, names = np.array([end_id], dtype="<u4").tobytes(), ["part", "start", "doc_ids", "lengths", "codes"]
        doc_ids, texts, size = [], [], 0

        def close() -> pa.RecordBatch:
            codes = encode_ids(np.frombuffer(b"".join(texts), dtype="<u4"))
            lengths = [len(t) // 4 for t in texts]
            columns = [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                       pa.array([lengths], pa.list_(pa.int64())), pa.array([codes], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            for low in range(0, len(batch), 256):
                some = batch.slice(low, 256)
                encoded = encoder.encode(some.column(1))
                for doc_id, ids in zip(some.column(0).to_pylist(), encoded):
                    if texts and size + len(ids) > 4 * SEGMENT_IDS:
                        yield close()
                        doc_ids, texts, size, start = [], [], 0, start + size // 4
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    size += len(ids) + 4
        if texts:
            yield close()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write a token table to the new folder ``path``.

    ``tokenizer_json`` is the text of a tokenizer definition. Ids are integers;
    rows without one come first, and rows sharing one stay next to each other,
    in the order of their texts. A NULL or empty text is stored as the end id
    alone. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(_segments(definition, end_id), SCHEMA).write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            part, start, doc_ids, lengths, codes = (batch.column(i)[row] for i in range(5))
            ids = decode_ids(codes.as_py()).astype("<u4", copy=False)
            n, ends = len(lengths.values), np.cumsum(lengths.values.to_numpy())
            cuts = np.concatenate([[0], 4 * ends]).astype(np.int32)
            texts = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
            starts = start.as_py() + ends - lengths.values.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(part, n), doc_ids.values, pa.array(starts), lengths.values, texts],
                names=["part", "doc_id", "start", "n_tokens", "ids"],
            )


def _part_starts(table: DataFrame) -> DataFrame:
    """Number of ids before each written part: one row per part."""
    size = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, n: total + n)
    before, total = [], 0
    for part, ids in sorted(table.groupBy("part").agg(F.sum(size)).collect()):
        before.append((part, total))
        total += ids
    return table.sparkSession.createDataFrame(before, "part int, before bigint")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers)."""
    table = spark.read.schema(SCHEMA).parquet(path)
    found = table.mapInArrow(_documents, "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    found = found.join(F.broadcast(_part_starts(table)), "part")
    return found.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
