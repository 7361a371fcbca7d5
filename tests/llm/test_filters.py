"""The filter audit against applying the filters one after another."""

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from snapdelta.llm.filters import audit_filters, measure_texts, neighbour_swaps


def test_neighbour_swaps_pass_through_all_orders():
    for n in range(1, 6):
        order = list(range(n))
        seen = {tuple(order)}
        for i in neighbour_swaps(n):
            order[i], order[i + 1] = order[i + 1], order[i]
            seen.add(tuple(order))
        assert len(seen) == len(list(permutations(range(n))))


@pytest.mark.parametrize("names", ["A", "ABCD"])
def test_audit_matches_applying_the_filters(spark, names):
    rng = random.Random(1)
    rows = [(rng.choice(["x", "y", None]), rng.random() < 0.5, *[rng.choice([True, False, False, None]) for _ in names]) for _ in range(300)]
    docs = spark.createDataFrame(rows, "part string, good boolean, " + ", ".join(f"f{n} boolean" for n in names))
    found = audit_filters(docs, {n: F.col(f"f{n}") for n in names}, F.col("part"), {"good": F.col("good")})
    expected, shares = [], {}
    for part in ("x", "y", None):
        own = [r for r in rows if r[0] == part]
        for order in permutations(range(len(names))):
            left = own
            for step, f in enumerate(order, 1):
                fails = [r for r in own if r[2 + f]]
                gone = [r for r in left if r[2 + f]]
                left = [r for r in left if not r[2 + f]]
                alone = sum(sum(bool(x) for x in r[2:]) == 1 for r in fails)
                shares[part, f] = shares.get((part, f), 0) + len(gone)
                name = "".join(names[i] for i in order)
                expected.append((part or "", name, step, len(left), len(gone), len(fails) - len(gone), alone, sum(r[1] for r in gone), (part, f)))
    expected = sorted((*row[:-1], shares[row[-1]]) for row in expected)
    assert sorted(map(tuple, found.collect())) == expected
    assert audit_filters(docs.where("false"), {"A": F.col("fA")}, F.col("part")).count() == 0


def test_measures(spark):
    texts = ["One two  two", None, "", "É $5\n#é A", "One two  two", "word " * 40000, "É $5\n#é A", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "x"), (None, "y"), (3, "x")], "doc_id int, text string").withColumn("key", F.lit(1))
    found = sorted(map(tuple, measure_texts(docs.repartition(3), keep=["key"]).where("doc_id IS NOT NULL").collect()))
    first, expected = {}, []
    for i, text in sorted([*enumerate(texts), (3, "x")], key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        signs = len(re.findall("[#$%&*|]", text))
        expected.append((i, 1, len(words), len(set(words)), len(text), len(re.findall("[A-Z]", text)), signs, first.setdefault(text, i) < i))
    assert found == sorted(expected)
    without = {r[0]: r[1] for r in measure_texts(docs.select("doc_id", "text", F.col("text").alias("t")), keep=["t"]).where("doc_id IS NULL").select("t", "copied").collect()}
    assert without == {"x": True, "y": False}
