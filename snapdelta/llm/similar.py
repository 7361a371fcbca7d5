"""Grouping documents whose word shingles overlap: a size-aware Jaccard join.

A document's set holds its distinct shingles of five words. Two documents link
when their sets have a Jaccard similarity of at least 0.75. Copies with equal
sets are one set from the start.

- Small sets list fixed-size subsets of themselves: sharing a subset of the
  right size is the same as being similar enough, so no other test is needed.
- Large sets are found through inverted lists. Two similar sets share a shingle
  among the rarest quarter of each, so only those shingles are listed. The
  number of shared ones rules out most other pairs. Each set lists a few more, so
  that it can do without its longest lists unless it has many of them: a passage
  found in many unlike texts ties none of them together.

The boundary between small and large is the size that gives the least total
work, from the sizes of all sets. Sets that may be similar are gathered in
clusters and compared exactly there, large clusters block by block. Sets already
linked through one set of their cluster are not compared with each other again.
Only one link per set and comparison leaves a task, never all pairs of a group.

Texts are read again for each step rather than stored as shingles, which take
more room than the texts. Only texts that a step needs are shuffled for it.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.llm.components import connected_components
from snapdelta.llm.contamination import _Lookup
from snapdelta.llm.tables import map_batches, stored
from snapdelta.llm.words import SPACED_FOLDED, mix, scan_words, text_slices, window_keys

SHINGLE = 5
#: Common shingles known by frequency; all rarer ones are ordered by key.
COMMON_SHINGLES = 200_000
#: Longer inverted lists tie their sets into one cluster instead of listing pairs.
PAIRED_LIST = 48
#: A larger cluster is cut into blocks of about so many sets or shingles.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 2_000_000
#: No set beyond this size is worth listing by subsets.
LARGEST_SMALL = 16
#: Size of the bitmap that tells most other ids from those of a group, 2 MB for any corpus.
ID_BITS = 1 << 24


def _needed(a: int, b: int) -> int:
    """Shingles that two sets of these sizes must share: 7 * shared >= 3 * (a + b)."""
    return -(-3 * (a + b) // 7)


def _partner_sizes(n: int) -> range:
    return range(-(-3 * n // 4), 4 * n // 3 + 1)


def _listed(n: int) -> int:
    """How many of its rarest shingles a set of ``n`` must list, and ``n // 16`` more to spare."""
    return n - -(-3 * n // 4) + 1 + n // 16


def _subset_cost(n: int) -> int:
    return sum(comb(n, _needed(n, m)) for m in _partner_sizes(n))


def small_boundary(sizes: dict[int, int]) -> int:
    """Largest set size to list by subsets, given the number of sets of each size."""
    def cost(x: int) -> int:
        return sum(c * (_subset_cost(n) if n <= x else _listed(n) + n) for n, c in sizes.items())

    return min(range(LARGEST_SMALL + 1), key=lambda x: (cost(x), x))


@lru_cache(maxsize=None)
def _subsets(n: int, size: int) -> np.ndarray:
    return np.array(list(combinations(range(n), size)), dtype=np.int64)


def _subset_keys(shingles: np.ndarray, boundary: int) -> np.ndarray:
    """Keys shared exactly by the small sets that are similar enough."""
    n, spread, out = len(shingles), mix(shingles), []
    for m in _partner_sizes(n):
        if m <= boundary:
            pair = np.uint64(min(n, m) * 1000 + max(n, m))
            out.append(mix(spread[_subsets(n, _needed(n, m))].sum(axis=1, dtype=np.uint64) + pair))
    return np.concatenate(out)


def _sets(column: pa.Array):
    """Yield each row's distinct shingles, ascending."""
    for _, _, data, bounds in text_slices(column):
        words = scan_words(data, bounds, SPACED_FOLDED)
        keys = window_keys(words.keys, SHINGLE)
        for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if high - low >= SHINGLE:
                own = np.sort(keys[low : high - SHINGLE + 1])
                new = np.ones(len(own), dtype=bool)
                np.not_equal(own[1:], own[:-1], out=new[1:])
                yield own[new]
            else:
                yield window_keys(words.keys[low:high], high - low) if high > low else words.keys[:0]


def _survey(batch: pa.RecordBatch):
    """Shingles in several documents of the batch, and the number of small sets by size."""
    sets = list(_sets(batch.column(0)))
    sizes = np.bincount([len(s) for s in sets if len(s) <= 2 * LARGEST_SMALL], minlength=1)
    every = np.sort(np.concatenate(sets)) if sets else np.empty(0, dtype=np.uint64)
    start = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.empty(0, dtype=np.int64)
    counts = np.diff(np.append(start, len(every)))
    often = counts >= 4
    small = np.flatnonzero(sizes)
    yield [
        pa.concat_arrays([pa.array(every[start[often]].view(np.int64)), pa.nulls(len(small), pa.int64())]),
        pa.concat_arrays([pa.nulls(int(often.sum()), pa.int64()), pa.array(small.astype(np.int64))]),
        pa.array(np.concatenate([counts[often], sizes[small]]).astype(np.int64)),
    ]


def _describe(common, boundary: int):
    """Per document: set size, set key, subset keys if small, rarest shingles if large or near the boundary."""
    def convert(batch: pa.RecordBatch):
        keys, rank = common.value
        lookup = _Lookup(keys)
        size, name, subsets, rare = [], [], [], []
        for s in _sets(batch.column(1)):
            n = len(s)
            size.append(n)
            name.append(mix(s).sum(dtype=np.uint64))
            subsets.append(_subset_keys(s, boundary).view(np.int64) if 0 < n <= boundary else None)
            if 4 * n >= 3 * (boundary + 1):
                at, index = lookup.find(s)
                if len(at):
                    s = np.concatenate([np.delete(s, at), s[at[np.argsort(rank[index], kind="stable")]]])
                rare.append(s[: _listed(n)].view(np.int64))
            else:
                rare.append(None)
        lists = pa.list_(pa.int64())
        yield [batch.column(0), pa.array(size, pa.int64()), pa.array(np.array(name, dtype=np.uint64).view(np.int64)),
               pa.array(subsets, lists), pa.array(rare, lists)]

    return convert


def _candidates(batches):
    """From (key, n, id) rows sorted by key and size: pairs of short lists, and
    for long lists a chain through all sets that are close enough in size.
    Subset keys have size 0 and are chained too: sharing one is enough."""
    names, rest, chained = ["a", "b", "na", "nb"], None, None

    def emit(key, n, ids, chain):
        if not len(key):  # all rows so far belong to a list that may go on
            return
        run = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        long = np.repeat((np.diff(run) > PAIRED_LIST) | (key[run[:-1]] == chain), np.diff(run)) if chain is not None else np.repeat(np.diff(run) > PAIRED_LIST, np.diff(run))
        long |= n == 0
        for d in range(1, min(PAIRED_LIST, len(key))):
            i = np.flatnonzero((key[d:] == key[:-d]) & (4 * n[:-d] >= 3 * n[d:]) & (~long[:-d] if d > 1 else True))
            if not len(i) and d > 1 and not (key[d:] == key[:-d]).any():
                break
            sizes = np.where(long[i], 0, n[i]), np.where(long[i], 0, n[i + d])
            yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(ids[i + d]), *map(pa.array, sizes)], names=names)

    for batch in batches:
        part = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:3]]
        if rest is not None:
            part = [np.concatenate(x) for x in zip(rest, part)]
        if not len(part[0]):
            continue
        cut = int(np.searchsorted(part[0], part[0][-1]))
        if len(part[0]) - cut > PAIRED_LIST:  # the last list is long already: chain it on from its last set
            yield from emit(*part, part[0][-1] if chained == part[0][-1] else chained)
            chained, rest = part[0][-1], [x[-1:] for x in part]
        else:
            yield from emit(*[x[:cut] for x in part], chained)
            chained, rest = (chained if chained == part[0][-1] else None), [x[cut:] for x in part]
    if rest is not None:
        yield from emit(*rest, chained)


def _candidate_links(leaders: DataFrame) -> DataFrame:
    """Pairs of sets (by document id) that may be similar."""
    kinds = F.array(F.struct(F.lit(0).cast("bigint").alias("n"), F.col("subsets").alias("keys")), F.struct("n", F.col("rare").alias("keys")))
    listed = leaders.select("id", F.inline(kinds)).select(F.explode("keys").alias("key"), "n", "id")
    order = ["key", "n", "id"]
    many = F.count(F.lit(1)).over(Window.partitionBy("key")) > PAIRED_LIST
    lists = listed.repartition("key").sortWithinPartitions(*order).withColumn("long", many & (F.col("n") > 0))
    # Similar sets share more listed shingles than either has to spare. So a set with
    # no more long lists than that meets all its partners in short ones.
    spare = "({0} - {0} div 4) div 16"
    long = lists.where("long").select(*order)
    crowded = long.groupBy("id", "n").agg(F.count(F.lit(1)).alias("lists")).where(f"lists > {spare.format('n')}").select("id")
    long = long.join(crowded, "id", "left_semi").select(*order).repartition("key").sortWithinPartitions(*order)
    found = [rows.mapInArrow(_candidates, "a bigint, b bigint, na bigint, nb bigint") for rows in (lists.where("NOT long").select(*order), long)]
    pairs = found[0].unionByName(found[1]).groupBy("a", "b", "na", "nb").agg(F.count(F.lit(1)).alias("shared"))
    # A set can miss at most its size less the overlap that similarity needs, and what it has to spare.
    missed = "{0} div 4 - {0} + {0} div 16"
    enough = (f"na = 0 OR shared >= (3 * (na + nb) + 6) div 7 + 1 + least({missed.format('na')}, {missed.format('nb')})"
              f" - greatest({spare.format('na')}, {spare.format('nb')})")
    return pairs.where(enough).select("a", "b")


def _reach(table: pa.Table, settled: np.ndarray) -> np.ndarray:
    """Smallest id that each set of ``table`` reaches through similar sets there.

    ``settled`` marks sets that are known to reach each other."""
    ids = table.column("id").to_numpy()
    sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in table.column("shingles")]
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column, owner = (np.cumsum(count > 1) - 1)[column[shared]], owner[shared]
    by = np.argsort(column, kind="stable")
    column, owner = column[by], owner[by]
    free = np.flatnonzero(~settled)
    overlap = np.zeros((len(free), len(sets)), dtype=np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        overlap += has[free] @ has.T
    linked = settled[:, None] & settled[None, :]
    linked[free] = 7 * overlap >= 3 * (n[free, None] + n[None, :])
    linked[:, free] = linked[free].T
    np.fill_diagonal(linked, True)
    order = np.argsort(ids, kind="stable")
    linked = linked[np.ix_(order, order)]
    label, before = np.arange(len(sets)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(linked, label[None, :], len(sets)).min(axis=1)
        label = label[label]
    reached = np.empty_like(ids)
    reached[order] = ids[order][label]
    return reached


def _compare_block(table: pa.Table) -> pa.Table:
    """Compare the sets of one block. Those that reach the cluster's pivot, which is in every block, are settled."""
    reached = _reach(table, np.zeros(len(table), dtype=bool))
    ids = table.column("id").to_numpy()
    settled = reached == reached[np.flatnonzero(ids == table.column("pivot")[0].as_py())[0]]
    if table.column("blocks")[0].as_py() == 1:  # no other block needs these sets
        table = table.set_column(table.column_names.index("shingles"), "shingles", pa.nulls(len(table), pa.binary()))
    return table.drop_columns(["pivot"]).append_column("reached", pa.array(reached)).append_column("settled", pa.array(settled))


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Compare two blocks of a cluster, at least one of which holds sets that are not settled."""
    return pa.table({"a": table.column("id"), "b": _reach(table, table.column("settled").to_numpy())})


def _shingle_sets(batch: pa.RecordBatch):
    sets = [s.tobytes() for s in _sets(batch.column(1))]
    yield [batch.column(0), *batch.columns[2:], pa.array(sets, pa.binary())]


def _split(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` that may be in ``ids``, with few others among them, and those that are surely not.

    Nothing is shuffled but one bitmap of hashed ids. Rows without an id are left out."""
    place = F.pmod(F.xxhash64("id"), F.lit(ID_BITS))
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = ids.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(position).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    tested = docs.where("id IS NOT NULL").withColumn("bucket", bucket).join(F.broadcast(bitmaps), "bucket", "left").withColumn("marked", marked)
    return tested.where("marked").select(*docs.columns), tested.where("NOT marked").select(*docs.columns)


def _blocks(sets: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(sets / F.lit(BLOCK_SETS)), F.ceil(shingles / F.lit(BLOCK_SHINGLES)))


def _numbers(end: Column) -> Column:
    """0, 1, ... up to but without ``end``, which is at least 1."""
    return F.sequence(F.lit(0).cast("bigint"), end - 1)


def _links(docs: DataFrame, clusters: DataFrame, classes: DataFrame) -> DataFrame:
    """Exact links inside each cluster: every set with the smallest one it reaches there.

    First each block is compared together with one set of the cluster, its pivot.
    Most near copies reach it and are settled: they need no comparison with each
    other any more. Only the other sets still meet all blocks."""
    sized = clusters.join(classes.select(F.col("leader").alias("node"), "n"), "node")
    sizes = sized.groupBy("component").agg(
        _blocks(F.count(F.lit(1)), F.sum("n")).alias("blocks"), F.min_by("node", F.xxhash64("node")).alias("pivot"))
    members = clusters.join(sizes, "component").select(F.col("node").alias("id"), "component", "blocks", "pivot")
    sets = map_batches(_split(docs, clusters.select(F.col("node").alias("id")))[0].join(members.hint("merge"), "id").select("id", "text", "component", "blocks", "pivot"),
                       "id bigint, component bigint, blocks bigint, pivot bigint, shingles binary", _shingle_sets)
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = sets.withColumn("own", own).withColumn("block", F.explode(F.when(F.col("id") == F.col("pivot"), _numbers(F.col("blocks"))).otherwise(F.array("own"))))
    columns = "id bigint, component bigint, blocks bigint, shingles binary, own bigint, block bigint"
    compared = stored(placed.groupBy("component", "block").applyInArrow(_compare_block, f"{columns}, reached bigint, settled boolean"), "blocks")

    n = F.length("shingles") / 8
    left = compared.where("blocks > 1 AND own = block")
    open_ = left.groupBy("component", "blocks").agg(
        *[_blocks(F.count_if(c), F.sum(F.when(c, n).otherwise(0))).alias(name) for name, c in (("free", ~F.col("settled")), ("fixed", F.col("settled")))]
    ).where("free > 0")
    # Joined by block, so that a large cluster is spread over the tasks.
    open_ = open_.select("component", "free", "fixed", F.explode(_numbers(F.col("blocks"))).alias("block"))
    spread = F.xxhash64("id", F.lit(1))
    place = F.when(F.col("settled"), F.col("free") + F.pmod(spread, F.col("fixed"))).otherwise(F.pmod(spread, F.col("free")))
    others = _numbers(F.when(F.col("settled"), F.col("free")).otherwise(F.col("free") + F.col("fixed")))
    met = left.join(open_, ["component", "block"]).withColumn("place", place).withColumn("other", F.explode(others)).where("place != other")
    pair = F.least("place", "other").alias("low"), F.greatest("place", "other").alias("high")
    rest = met.select("id", "shingles", "settled", "component", *pair).groupBy("component", "low", "high").applyInArrow(_compare_blocks, "a bigint, b bigint")
    return compared.select(F.col("id").alias("a"), F.col("reached").alias("b")).unionByName(rest)


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return per row of ``docs``: its id, ``n_shingles`` and ``component_id``,
    the smallest id reachable by links, its own included.

    Words are separated by ASCII white space and A-Z equals a-z. A text of
    fewer than five words has one shingle, the whole text. NULL and empty texts
    have none and link with nothing. Ids are integers. A row without an id
    links with nothing and has no component; rows sharing an id also share
    their links. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    counted = map_batches(docs.select("text"), "shingle bigint, size bigint, n bigint", _survey).groupBy("shingle", "size").agg(F.sum("n").alias("n"))
    counted = stored(counted, "shingle-counts")
    sizes = {r[0]: r[1] for r in counted.where("size > 0").select("size", "n").collect()}
    common = counted.where("shingle IS NOT NULL").orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).select("shingle", "n").toArrow()
    keys = common.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    shipped = spark.sparkContext.broadcast((keys[order], common.column("n").to_numpy()[order]))
    describe = _describe(shipped, small_boundary(sizes))

    def described(rows: DataFrame) -> DataFrame:
        return map_batches(rows, "id bigint, n bigint, name bigint, subsets array<bigint>, rare array<bigint>", describe)

    sets = stored(described(docs).select("id", "n", "name"), "sets")
    classes = stored(sets.where("n > 0").groupBy("name", "n").agg(F.min("id").alias("leader")), "classes")
    copies, others = _split(docs, sets.join(classes, ["name", "n"]).where("id != leader").select("id"))
    leaders = described(copies).join(classes.select(F.col("leader").alias("id")).hint("merge"), "id", "left_semi")
    clusters = stored(connected_components(_candidate_links(leaders.unionByName(described(others)))), "clusters")
    found = connected_components(_links(docs, clusters, classes))
    named = classes.join(found, F.col("leader") == F.col("node"), "left").select("name", "n", F.coalesce("component", "leader").alias("found"))
    out = sets.select("id", "n", "name").join(named, ["name", "n"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("found", "id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))
