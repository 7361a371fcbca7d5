"""Repairing the turn structure of conversations with the cheapest edits.

A repaired conversation is an optional system turn and then pairs of a user and
an assistant turn, or it is empty. Turns may be kept, given another role or
deleted, and empty ones may be inserted, each at a price. The possible edits form
a lattice: a node is a number of turns read and the role written last, an edge is
an edit. Two Dijkstra searches run through it, one from the start and one back
from the ends. They stop once no cheaper or equally cheap crossing is left. Of all
cheapest ways through the crossings, the one whose edits spell the least text wins.

The search sees one character per turn, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from snapdelta.llm.tables import map_batches, stored

SPACE = r"\x20\x09-\x0D"


class Prices(NamedTuple):
    """Cost of each edit; ``truncated`` is added for a truncated turn that is not deleted.
    Inserting has to cost something, or a repair could go on for ever."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


#: Role written last -> initials that may follow, with the state each leads to.
_FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
#: The role that a changed or inserted turn gets after each state.
_GIVEN = {"": "u", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}

Node = tuple[int, str]


class _Lattice:
    """Edits of one conversation. In ``turns``, a letter is a turn's role initial
    (``x``: any other) in upper case if it is truncated; ``-`` has to be deleted."""

    def __init__(self, turns: str, prices: Prices):
        self.turns, self.prices = turns, prices

    def edits(self, node: Node) -> Iterator[tuple[str, int, Node]]:
        """Edit, cost and next node."""
        (at, last), prices = node, self.prices
        given = _GIVEN[last]
        yield "I", prices.insert, (at, given)
        if at == len(self.turns):
            return
        yield "D", prices.delete, (at + 1, last)
        turn = self.turns[at]
        if turn != "-":
            extra, initial = prices.truncated * turn.isupper(), turn.lower()
            if initial in _FOLLOWS[last]:
                yield "K", extra, (at + 1, _FOLLOWS[last][initial])
            if initial != given:
                yield "R", extra + prices.rerole, (at + 1, given)

    def edits_before(self, node: Node) -> Iterator[tuple[str, int, Node]]:
        """Edit, cost and node before."""
        at, _ = node
        for before in [(at, last) for last in _FOLLOWS] + [(at - 1, last) for last in _FOLLOWS if at]:
            for edit, cost, after in self.edits(before):
                if after == node:
                    yield edit, cost, before


def cheapest_edits(turns: str, prices: Prices = Prices()) -> tuple[int, str]:
    """Cost and letters (K keep, R rerole, D delete, I insert) of the cheapest repair; see ``_Lattice`` for ``turns``."""
    lattice, ends = _Lattice(turns, prices), [(len(turns), last) for last in _ENDS]
    steps = lattice.edits, lattice.edits_before
    cost: tuple[dict[Node, int], dict[Node, int]] = ({(0, ""): 0}, dict.fromkeys(ends, 0))
    heaps = [[(0, (0, ""))], [(0, end) for end in ends]]
    final: tuple[dict[Node, int], dict[Node, int]] = ({}, {})
    best = prices.delete * len(turns)  # deleting everything always works
    # Equally cheap crossings are finished too, so no way of the least cost is missed.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(len(heaps[1]) < len(heaps[0]))
        so_far, node = heappop(heaps[side])
        if node in final[side]:
            continue
        final[side][node] = so_far
        for _, price, other in steps[side](node):
            if so_far + price < cost[side].get(other, best + 1):
                cost[side][other] = so_far + price
                heappush(heaps[side], (so_far + price, other))
                if other in cost[1 - side]:
                    best = min(best, so_far + price + cost[1 - side][other])
    # What is left to pay from each node on a cheapest way: known behind the crossings, carried over them to the start.
    left = dict.fromkeys(ends, 0) | final[1]
    for so_far, node in sorted(((c, n) for n, c in final[0].items()), reverse=True):  # free edits lead to later turns
        if any(so_far + price + left.get(after, best + 1) == best for _, price, after in lattice.edits(node)):
            left[node] = best - so_far
    node, letters = (0, ""), []
    while node not in ends:
        edit, price, after = min(e for e in lattice.edits(node) if left.get(e[2], best + 1) == left[node] - e[1])
        letters.append(edit)
        node = after
    return best, "".join(letters)


@lru_cache(maxsize=1 << 14)
def _known_edits(turns: str, prices: Prices) -> tuple[int, str]:
    """Short conversations have few different shapes, so their repairs are remembered."""
    return cheapest_edits(turns, prices)


_EDITS = pa.list_(pa.struct([("place", pa.int32()), ("step", pa.int32()), ("edit", pa.string()), ("new_role", pa.string())]))


def _edit_rows(turns: str, letters: str) -> Iterator[dict]:
    """Each edit with the place of its turn; an inserted turn has the place of the turn it precedes."""
    place, last = 0, ""
    for step, edit in enumerate(letters):
        given = _GIVEN[last] if edit in "RI" else None
        yield {"place": place, "step": step, "edit": edit, "new_role": given and _ROLES[given]}
        last = last if edit == "D" else given or turns[place].lower()
        place += edit != "I"


def number_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Return the turns with their ``place`` in the conversation, from 0, their
    ``fault``, and whether they are ``misplaced``: no such role may follow the one before.

    Turns are ordered by number (NULL first), then role and text. A turn is
    ``blank`` if only white space is left of it, else ``duplicate`` if role and text
    occurred before, else ``truncated`` if its last sign is not one of ``.!?``, else
    its fault is NULL. NULL roles and texts are empty; rows without an id are one
    conversation. Other columns are ignored.
    """
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    )
    said = Window.partitionBy("id").orderBy("turn", "role", "text")
    same = Window.partitionBy("id", "role", "text").orderBy("place")
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    )
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(said), F.substring("role", 1, 1))
    placed = rows.withColumns({"place": F.row_number().over(said) - 1, "misplaced": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))})
    return placed.withColumn("fault", fault)


def repair_turns(numbered: DataFrame, prices: Prices = Prices()) -> DataFrame:
    """Return the turns of ``number_turns`` with their ``edit``, its cost and the role after it.

    Blank and duplicate turns are always deleted. Inserted turns are rows of their
    own with an empty text and no turn number, role or fault. ``step`` orders all
    edits of a conversation, and ``new_role`` is NULL for deleted turns.
    """
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    coded = numbered.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", letter.alias("letter")))).alias("turns"))
    coded = coded.select("id", F.array_join("turns.letter", "").alias("turns"))

    def convert(batch: pa.RecordBatch):
        for i in range(len(batch)):
            turns = batch.column(1)[i].as_py()
            search = _known_edits if len(turns) <= 64 else cheapest_edits
            edits = pa.array([list(_edit_rows(turns, search(turns, prices)[1]))], _EDITS)
            yield [batch.column(0).slice(i, 1), edits]

    kind = numbered.schema["id"].dataType.simpleString()
    found = map_batches(coded, f"id {kind}, edits array<struct<place:int,step:int,edit:string,new_role:string>>", convert)
    edits = found.select(F.col("id").alias("edit_id"), F.inline("edits").alias("edit_place", "step", "edit", "given"))
    # Turns are joined by conversation and place, so a long conversation is spread over the tasks.
    own = F.col("id").eqNullSafe(F.col("edit_id")) & (F.col("place") == F.col("edit_place")) & (F.col("edit") != "I")
    joined = edits.join(numbered, own, "left")
    role = F.when(F.col("edit") != "D", F.coalesce("given", "role"))
    price = F.when(F.col("edit") == "D", prices.delete).when(F.col("edit") == "I", prices.insert).otherwise(
        F.when(F.col("edit") == "R", prices.rerole).otherwise(0) + F.when(F.col("fault") == "truncated", prices.truncated).otherwise(0)
    )
    return joined.select(
        F.col("edit_id").alias("id"), "step", "edit", price.cast("bigint").alias("cost"), "turn", "role",
        F.coalesce("text", F.lit("")).alias("text"), "fault", role.alias("new_role"),
    )


def _audits(id_type: pa.DataType):
    """Cost, audit and digest of each conversation from its edits in order; texts pass through and are not kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for conversation, edits in groupby(rows, key=itemgetter(0)):
            cost, letters, digest, line = 0, [], hashlib.sha256(), ""
            for _, _, price, edit, role, text in edits:
                cost += price
                letters.append(edit)
                if role is not None:
                    digest.update(f"{line}{role}:{text}".encode())
                    line = "\n"
            columns = [pa.array([conversation], id_type), pa.array([cost]), pa.array(["".join(letters)]), pa.array([digest.hexdigest()])]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "cost", "audit", "repaired_sha256"])

    return run


def repair_report(turns: DataFrame, prices: Prices = Prices(), id_col: str = "conv_id", **columns: str) -> DataFrame:
    """Return what is wrong with each conversation and how it is repaired.

    Per conversation: its id, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` changes of role, the ``cost``
    of the repair, its ``audit`` (the edits' initials in order) and
    ``repaired_sha256``, a digest of the repaired turns as ``role:text`` lines.
    """
    numbered = stored(number_turns(turns, id_col, **columns), "turns")
    repaired = repair_turns(numbered, prices)
    spelled = repaired.select("id", "step", "cost", "edit", "new_role", "text").repartition("id").sortWithinPartitions("id", "step")
    id_field = numbered.schema["id"]
    audits = spelled.mapInArrow(_audits(to_arrow_type(id_field.dataType)), f"id {id_field.dataType.simpleString()}, cost bigint, audit string, repaired_sha256 string")

    def count(condition: str) -> Column:
        return F.count_if(F.expr(condition))

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint")
    faults = numbered.groupBy("id").agg(
        gaps.alias("gaps"), *[count(f"fault = '{f}'").alias(f) for f in ("blank", "duplicate", "truncated")], count("misplaced").alias("illegal"),
    )
    both = faults.join(audits.withColumnRenamed("id", "audited"), F.col("id").eqNullSafe(F.col("audited")))
    return both.select(F.col("id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
