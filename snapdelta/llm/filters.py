"""How document filters act together, in every order they could be applied.

Each document fails some of the filters; the set of those is its failure mask.
Within a part of the collection the masks and their numbers of documents make a
decision diagram with one level per filter: one branch for passing and one for
failing, with counts at the ends. Down the branch of passing, each level shows
what its filter removes and what is left. Swapping two neighbouring levels gives
the diagram of another order, so all orders follow from one count of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.tables import map_batches, stored
from snapdelta.llm.words import SPACED, scan_words, text_slices

#: All orders of more filters than this are too many to list.
MOST_FILTERS = 7
_SIGNS = np.isin(np.arange(256), list(b"#$%&*|"))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_CHARACTERS = (np.arange(256) & 0xC0) != 0x80


def _measures(batch: pa.RecordBatch):
    for a, b, data, bounds in text_slices(batch.column(0)):
        words = scan_words(data, bounds, SPACED)
        n = np.diff(words.first)
        row = np.repeat(np.arange(b - a), n)
        order = np.lexsort((words.keys, row))
        key, row = words.keys[order], row[order]
        new = np.ones(len(key), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
        cuts = bounds - bounds[0]

        def count(kind: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate([[0], np.cumsum(kind[words.data])])[cuts]))

        copies = [hashlib.sha256(words.data[low:high]).digest() for low, high in zip(cuts[:-1], cuts[1:])]
        yield [
            *[c.slice(a, b - a) for c in batch.columns[1:]], pa.array(n), pa.array(np.bincount(row[new], minlength=b - a)),
            count(_CHARACTERS), count(_CAPITALS), count(_SIGNS), pa.array(copies, pa.binary()),
        ]


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Return per row of ``docs``: its id, the columns in ``keep``, ``n_words``,
    ``n_distinct`` words, ``n_chars``, ``n_capitals`` (A-Z), ``n_signs`` (any of
    ``#$%&*|``) and ``copied`` (whether a row with a smaller id has the same text).

    Words end at ASCII white space. A NULL text is empty. A row without an id
    counts as later than those with one. Other columns are ignored.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"), *[F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)])
    counts = ["n_words", "n_distinct", "n_chars", "n_capitals", "n_signs"]
    schema = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[1:]] + [f"{c} bigint" for c in counts] + ["key binary"]
    measured = stored(map_batches(rows, ", ".join(schema), _measures), "text-measures")
    # The least id of each text comes from an aggregate. Joining on text and id spreads the copies of one text.
    first = measured.groupBy(F.col("key").alias("text_key")).agg(F.min("id").alias("first"))
    same = (F.col("key") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("first"))
    kept = [F.col(f"kept{i}").alias(c) for i, c in enumerate(keep)]
    return measured.join(first, same, "left").select(F.col("id").alias(id_col), *kept, *counts, F.col("text_key").isNull().alias("copied"))


class Diagram:
    """Decision diagrams over failure masks. A node is (filter, passed, failed), an
    end is a tuple of counts; equal nodes are one object."""

    def __init__(self, filters: int, counts: dict[int, tuple[int, ...]], kinds: int):
        self.nodes: dict[tuple, tuple] = {}
        self.sums: dict[int, tuple[int, ...]] = {}
        self.filters, self.none = filters, (0,) * kinds
        self.root = self._build(0, 0, counts)

    def _node(self, node: tuple) -> tuple:
        return self.nodes.setdefault((node[0], id(node[1]), id(node[2])), node)

    def _build(self, level: int, mask: int, counts: dict[int, tuple[int, ...]]) -> tuple:
        if level == self.filters:
            end = ("end", counts.get(mask, self.none))
            return self.nodes.setdefault(end, end)
        return self._node((level, self._build(level + 1, mask, counts), self._build(level + 1, mask | 1 << level, counts)))

    def swap(self, level: int) -> None:
        """Exchange the filters at ``level`` and the one after it."""
        self.root = self._swap(self.root, level)

    def _swap(self, node: tuple, level: int) -> tuple:
        if level:
            return self._node((node[0], self._swap(node[1], level - 1), self._swap(node[2], level - 1)))
        upper, (lower, a, b), (_, c, d) = node
        return self._node((lower, self._node((upper, a, c)), self._node((upper, b, d))))

    def total(self, node: tuple) -> tuple[int, ...]:
        """Counts of all documents below a node."""
        if node[0] == "end":
            return node[1]
        if id(node) not in self.sums:
            self.sums[id(node)] = tuple(map(sum, zip(self.total(node[1]), self.total(node[2]))))
        return self.sums[id(node)]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Down the branch of passing: each filter, what it removes and what it leaves."""
        node = self.root
        while node[0] != "end":
            yield node[0], self.total(node[2]), self.total(node[1])
            node = node[1]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Positions to swap with the next one, one after another, to pass through all orders of ``n`` things."""
    if n < 2:
        return
    inner, down = neighbour_swaps(n - 1), True
    while True:
        yield from reversed(range(n - 1)) if down else range(n - 1)
        step = next(inner, None)
        if step is None:
            return
        yield step + down
        down = not down


def _all_orders(names: Sequence[str], lost: Sequence[str]):
    def audit(masks: pa.Table) -> pa.Table:
        kinds = ["documents", *lost]
        counts = {m: tuple(c) for m, *c in zip(*[masks.column(c).to_pylist() for c in ("mask", *kinds)])}
        diagram = Diagram(len(names), counts, len(kinds))
        alone = [counts.get(1 << f, diagram.none)[0] for f in range(len(names))]
        failing = [sum(c[0] for m, c in counts.items() if m >> f & 1) for f in range(len(names))]
        shares, rows = [0] * len(names), []
        swaps = neighbour_swaps(len(names))
        while True:
            steps = list(diagram.steps())
            order = "".join(names[f] for f, _, _ in steps)
            for step, (f, removed, kept) in enumerate(steps, 1):
                shares[f] += removed[0]
                rows.append((order, step, kept[0], removed[0], failing[f] - removed[0], alone[f], *removed[1:], f))
            level = next(swaps, None)
            if level is None:
                break
            diagram.swap(level)
        *columns, which = map(list, zip(*rows))
        part = pa.array([masks.column("part")[0].as_py()] * len(rows), pa.string())
        arrays = [part, pa.array(columns[0]), pa.array(columns[1], pa.int32()), *[pa.array(c, pa.int64()) for c in columns[2:]]]
        arrays.append(pa.array([shares[f] for f in which], pa.int64()))
        return pa.table(arrays, names=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{k}_lost" for k in lost], "shapley"])

    return audit


def audit_filters(docs: DataFrame, failures: dict[str, Column], part: Column, lost: dict[str, Column] | None = None) -> DataFrame:
    """Return one row per part, order of the filters and step.

    ``failures`` says for each filter, named by one letter, when a document
    fails it. ``part`` divides the documents; NULL is the part "". ``lost`` marks
    documents whose removal matters, such as good ones.

    Per row: ``part``, ``filter_order``, ``step`` (from 1), ``kept`` after the step,
    ``removed`` in it, ``redundant`` (failing this filter but removed before),
    ``unique_fails`` (failing this filter alone), ``<name>_lost`` (marked documents
    removed here) and ``shapley``, what the filter removes summed over all orders.
    A condition that is NULL doesn't hold. Without documents there are no rows.
    """
    names, lost = list(failures), lost or {}
    if not 1 <= len(names) <= MOST_FILTERS or any(len(n) != 1 for n in names):
        raise ValueError(f"name one to {MOST_FILTERS} filters by one letter each")
    bits = [F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(failures.values())]
    marks = [F.when(condition, 1).otherwise(0).alias(name) for name, condition in lost.items()]
    flags = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), sum(bits[1:], bits[0]).alias("mask"), *marks)
    masks = flags.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("documents"), *[F.sum(name).alias(name) for name in lost])
    counts = "kept bigint, removed bigint, redundant bigint, unique_fails bigint"
    schema = f"part string, filter_order string, step int, {counts}, {''.join(f'{k}_lost bigint, ' for k in lost)}shapley bigint"
    # A part has at most one row per mask here.
    return masks.groupBy("part").applyInArrow(_all_orders(names, list(lost)), schema)
