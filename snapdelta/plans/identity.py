"""Which company is which over time: partial copies that would make companies
look removed and new, and companies that go on under another key."""

from __future__ import annotations

import logging
from itertools import combinations
from statistics import median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdelta.entities import ROOT
from snapdelta.functions.dates import snapshot_date
from snapdelta.functions.names import name_words
from snapdelta.operators.catalog import on_dates
from snapdelta.operators.components import smallest_linked
from snapdelta.plans.registry import change_history_of, rekeyed_of
from snapdelta.session import shared_dir
from snapdelta.sources import tables

DATE = "anomesdia"
NAME = ROOT.tracked[0]
# Share of common words from which two names count as one company's.
LIKENESS = 0.75
# Names of more words are compared in pairs.
SHORT_NAME = 8
DATES = ("snapshot_date", "previous_date")

log = logging.getLogger(__name__)


class CopySize(NamedTuple):
    """How complete one date's copy is, and the date that a feed should compare it with."""

    snapshot_date: int
    companies: int
    lowest_expected: float
    partial: bool
    compare_with: int | None


def copy_sizes(snaps: DataFrame, deviations: float = 5.0, least_deviation: float = 0.01) -> list[CopySize]:
    """Judge every valid date by its number of distinct companies.

    A copy is partial if it has fewer than the median of all dates minus
    ``deviations`` times the median deviation, which counts as at least
    ``least_deviation`` of the median. The list is as long as the calendar.
    """
    day = snapshot_date(DATE)
    found = snaps.where(day.isNotNull()).groupBy(day.alias("d")).agg(F.count_distinct(ROOT.key).alias("n")).collect()
    counts = sorted((r["d"], r["n"]) for r in found)
    if not counts:
        return []
    middle = median(n for _, n in counts)
    spread = max(median(abs(n - middle) for _, n in counts), least_deviation * middle)
    lowest, sizes, whole = float(middle - deviations * spread), [], None
    for d, n in counts:
        partial = n < lowest
        sizes.append(CopySize(d, n, lowest, partial, None if partial else whole))
        whole = whole if partial else d
    return sizes


def partial_snapshot_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date's size and the whole copy to compare it with; warns if the newest copy is partial."""
    sizes = copy_sizes(tables.registry(spark, tables_dir))
    if sizes and sizes[-1].partial:
        log.warning("the newest snapshot, %s, is partial: %s companies", sizes[-1].snapshot_date, sizes[-1].companies)
    return spark.createDataFrame(sizes, "snapshot_date int, companies bigint, lowest_expected double, partial boolean, compare_with int")


def whole_copies(snaps: DataFrame) -> DataFrame:
    """The rows of all dates whose copy is not partial."""
    return snaps.where(on_dates(snaps, [s.snapshot_date for s in copy_sizes(snaps) if not s.partial]))


def company_lineage_of(snaps: DataFrame) -> DataFrame:
    """Each company key with the lasting id of its company: the earliest key that
    it is linked with, the smallest among equals.

    Keys are linked when a name leaves one key and appears under one other key
    between two neighbouring whole copies. Partial copies make no links, but their
    keys and dates count.
    """
    day = snapshot_date(DATE)
    rows = snaps.where(day.isNotNull() & ROOT.filter_condition() & F.col(ROOT.key).isNotNull())
    spans = rows.groupBy(ROOT.key).agg(F.min(day).alias("first_date"), F.max(day).alias("last_date"))
    links = rekeyed_of(change_history_of(whole_copies(snaps), ROOT)).select(F.col("old_key").alias("a"), F.col("new_key").alias("b"))
    members = smallest_linked(links).withColumnRenamed("key", ROOT.key)
    first = spans.join(members, ROOT.key).groupBy("smallest").agg(F.min(F.struct("first_date", ROOT.key))[ROOT.key].alias("company_id"))
    ids = members.join(first, "smallest").select(ROOT.key, "company_id")
    return spans.join(ids, ROOT.key, "left").select(
        ROOT.key, F.coalesce("company_id", ROOT.key).alias("company_id"), "first_date", "last_date"
    )


def company_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lasting id per company over all its key changes."""
    return company_lineage_of(tables.registry(spark, tables_dir))


def _word_pairs(classes: DataFrame) -> DataFrame:
    """Replace ``words`` by ``pair``: hashes of pairs of a name's rarest words, one row each.

    Different names that are alike share three words or more. With words in one
    order, their first two common words are among the first
    ``size - ceil(LIKENESS * size) + 2`` of either name, so both have that pair.
    """
    own = [c for c in classes.columns if c != "words"]
    words = classes.select(*own, F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.sort_array(F.collect_list(F.struct("n", "word")))
    size = F.col("size")
    kept = F.slice(F.col("rarest"), F.lit(1), (size - F.ceil(size * LIKENESS) + 2).cast("int"))
    ranked = words.join(counts, "word").groupBy(*own).agg(rarest.alias("rarest")).withColumn("rarest", kept)
    pairs = F.flatten(F.transform("rarest", lambda x, i: F.transform(
        F.slice("rarest", i + 2, F.size("rarest")), lambda y: F.xxhash64(x["word"], y["word"]))))
    return ranked.select(*own, F.explode(pairs).alias("pair"))


def _needed(a: int, b: int) -> int | None:
    """How many words names of ``a`` and ``b`` words must share to be alike, None if they never are."""
    return next((n for n in range(1, min(a, b) + 1) if n / (a + b - n) >= LIKENESS), None)


def _met(old: Column, new: Column, n_old: Column, n_new: Column) -> Column:
    """A matching old and new name, as each of the two sees it."""
    return F.array(
        F.struct(F.lit(True).alias("is_old"), old.alias("company"), new.alias("other"), n_new.alias("n")),
        F.struct(F.lit(False).alias("is_old"), new.alias("company"), old.alias("other"), n_old.alias("n")),
    )


def _short_matches(classes: DataFrame) -> DataFrame:
    """Each company name of up to ``SHORT_NAME`` words with names of the other side that are like it.

    Two such names are alike exactly if they share a set of words of the size
    that their lengths need. All names with one such set are alike, so a row per
    name and set, with the number ``n`` of matching companies and the ``other``
    smallest one, tells whether a name has a single match. Pairs are never listed.
    """
    sizes = range(1, SHORT_NAME + 1)
    places = [(a, b, list(at)) for a in sizes for b in sizes if (n := _needed(a, b)) for at in combinations(range(a), n)]
    sets = classes.sparkSession.createDataFrame(places, "size int, other_size int, places array<int>")
    listed = classes.withColumn("size", F.size("words")).join(F.broadcast(sets), "size").withColumn(
        "shared", F.transform("places", lambda i: F.get("words", i)))
    sides = None
    for own, count, is_old in (("old", "n_old", True), ("new", "n_new", False)):
        lengths = ("size", "other_size") if is_old else ("other_size", "size")
        side = listed.where(F.col(count) > 0).select(
            *DATES, "shared", *[F.col(c).alias(name) for c, name in zip(lengths, ("old_size", "new_size"))],
            F.lit(is_old).alias("is_old"), F.col(own).alias("company"), F.col(count).alias("n"))
        sides = side if sides is None else sides.unionByName(side)
    alike = Window.partitionBy(*DATES, "old_size", "new_size", "shared")

    def across(value: str, total) -> Column:
        """``total`` of a column over the names of the other side."""
        old, new = (total(F.when(F.col("is_old") == side, F.col(value))).over(alike) for side in (True, False))
        return F.when(F.col("is_old"), new).otherwise(old)

    found = sides.select(*DATES, "is_old", "company", across("company", F.min).alias("other"), across("n", F.sum).alias("n"))
    return found.where("n > 0")


def _long_matches(classes: DataFrame) -> DataFrame:
    """The same for pairs with a longer name, which are compared if they share a pair of their rarest words."""
    long = classes.where(F.size("words") > SHORT_NAME * LIKENESS)
    # Words are looked up once for each pair of names, not carried along with every word and pair of words.
    pairs = _word_pairs(long.select(*DATES, F.col("old.key").alias("old_key"), F.col("new.key").alias("new_key"), F.size("words").alias("size"), "words"))
    old = pairs.where("old_key IS NOT NULL").select(*DATES, "pair", "old_key", F.col("size").alias("old_size"))
    new = pairs.where("new_key IS NOT NULL").select(*DATES, "pair", "new_key", F.col("size").alias("new_size"))
    larger, smaller = F.greatest("old_size", "new_size"), F.least("old_size", "new_size")
    near = old.join(new, [*DATES, "pair"]).where((larger > SHORT_NAME) & (smaller >= larger * LIKENESS)).select(*DATES, "old_key", "new_key").distinct()
    near = near.join(long.select(*DATES, F.col("old.key").alias("old_key"), "old", "n_old", F.col("words").alias("old_words")), [*DATES, "old_key"])
    near = near.join(long.select(*DATES, F.col("new.key").alias("new_key"), "new", "n_new", F.col("words").alias("new_words")), [*DATES, "new_key"])
    alike = near.where(_likeness("old_words", "new_words") >= LIKENESS)
    return alike.select(*DATES, F.inline(_met(F.col("old"), F.col("new"), F.col("n_old"), F.col("n_new"))))


def _likeness(a: str, b: str) -> Column:
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def renamed_and_rekeyed_of(changed: DataFrame) -> DataFrame:
    """Pairs of a vanished and a new company whose names are alike but not equal,
    if neither is like any other. ``changed`` comes from ``change_history_of``.

    Names with the same words are one class with its counts, so many companies of
    one name never pair up one by one.
    """
    shared_dir(changed.sparkSession)
    company = F.struct(F.col(ROOT.key).alias("key"), F.col(NAME).alias("name"))
    lone = changed.where(F.col(ROOT.key).isNotNull() & F.col(NAME).isNotNull() & F.col("acao").isin("I", "D"))
    gone, new = F.col("acao") == "D", F.col("acao") == "I"
    classes = lone.withColumn("words", name_words(F.col(NAME))).where(F.size("words") > 0).groupBy(*DATES, "words").agg(
        F.count_if(gone).alias("n_old"), F.count_if(new).alias("n_new"),
        F.min(F.when(gone, company)).alias("old"), F.min(F.when(new, company)).alias("new"),
    ).checkpoint()
    # Long names with equal words are one class and need no comparison.
    same = classes.where((F.size("words") > SHORT_NAME) & (F.col("n_old") > 0) & (F.col("n_new") > 0)).select(
        *DATES, F.inline(_met(F.col("old"), F.col("new"), F.col("n_old"), F.col("n_new"))))
    matches = _short_matches(classes).unionByName(same).unionByName(_long_matches(classes))
    single = matches.groupBy(*DATES, "is_old", "company").agg(
        F.max("n").alias("n"), F.min("other").alias("other"), F.max("other").alias("last")).where("n = 1 AND other = last")
    old, new = (F.when(F.col("is_old") == side, F.col("company")).otherwise(F.col("other")) for side in (True, False))
    # A pair stands if each of the two has only the other.
    pairs = single.select(*DATES, old.alias("old"), new.alias("new")).groupBy(*DATES, "old", "new").count().where("count = 2 AND old.name != new.name")
    return pairs.withColumn("old_words", name_words(F.col("old.name"))).withColumn("new_words", name_words(F.col("new.name"))).select(
        *DATES, F.col("old.key").alias("old_key"), F.col("new.key").alias("new_key"),
        F.col("old.name").alias("old_name"), F.col("new.name").alias("new_name"), _likeness("old_words", "new_words").alias("likeness"),
    )


def renamed_and_rekeyed_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies that seem to return under a new key and a slightly different name, for review."""
    return renamed_and_rekeyed_of(change_history_of(whole_copies(tables.registry(spark, tables_dir)), ROOT))
