"""Conversation repair against a search through all edits, on made-up turns."""

import hashlib
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from snapdelta.llm.repair import Prices, cheapest_edits, number_turns, repair_report, repair_turns

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def brute_force(turns, prices):
    """Least (cost, audit) over all edits, with up to two inserted turns in a row."""

    @lru_cache(maxsize=None)
    def best(at, last, inserted):
        options = [(0, "")] if at == len(turns) and last in ("", "a") else []
        given = "a" if last == "u" else "u"

        def add(cost, letter, *after):
            rest = best(*after)
            if rest:
                options.append((cost + rest[0], letter + rest[1]))

        if inserted < 2:
            add(prices.insert, "I", at, given, inserted + 1)
        if at < len(turns):
            turn = turns[at]
            add(prices.delete, "D", at + 1, last, 0)
            extra = prices.truncated * turn.isupper()
            if turn.lower() in NEXT[last]:
                add(extra, "K", at + 1, turn.lower(), 0)
            if turn != "-" and turn.lower() != given:
                add(extra + prices.rerole, "R", at + 1, given, 0)
        return min(options, default=None)

    return best(0, "", 0)


@pytest.mark.parametrize("prices", [Prices(), Prices(1, 4, 1, 1), Prices(2, 3, 2, 0), Prices(0, 1, 1, 0), Prices(3, 9, 2, 7)])
def test_cheapest_edits_match_all_edits(prices):
    rng = random.Random(7)
    cases = ["", "s", "ua", "u" * 9, "uaua-uaua", "a" * 7] + ["".join(rng.choices("suaxSUAX-", k=rng.randint(1, 12))) for _ in range(400)]
    assert [(t, *cheapest_edits(t, prices)) for t in cases] == [(t, *brute_force(t, prices)) for t in cases]


def test_long_conversation():
    cost, audit = cheapest_edits("s" + "ua" * 5000 + "u" + "ua" * 5000)
    assert (cost, len(audit), audit.count("D")) == (2, 20002, 1) and audit.index("D") == 10001


TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 3, "assistant", "So."), (1, 3, "assistant", "So."),
    (2, None, None, "x."), (2, 5, "user", " \n"), (2, 7, "user", "cut off"), (2, 8, "assistant", "Yes! "),
    (3, 1, "tool", "Made up."), (3, 2, "assistant", "Right."),
    (None, 1, "user", None), (4, 2, "assistant", "b."), (4, 2, "assistant", "a."), (4, 1, "user", "A question?"),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string").withColumns({"id": F.lit("x"), "edit": F.lit(1)})
    found = {r[0]: tuple(r)[1:] for r in repair_report(turns).collect()}
    assert found == {
        1: (1, 0, 1, 0, 1, 2, "KKKD", sha("system:Be brief.\nuser:Why?\nassistant:So.")),
        2: (1, 1, 0, 1, 2, 5, "RDDK", sha("user:x.\nassistant:Yes! ")),
        3: (0, 0, 0, 0, 1, 1, "RK", sha("user:Made up.\nassistant:Right.")),
        4: (0, 0, 0, 0, 1, 2, "KDK", sha("user:A question?\nassistant:b.")),
        None: (0, 1, 0, 0, 0, 2, "D", sha("")),
    }
    assert repair_report(turns.where("false")).count() == 0


def test_repaired_turns_and_inserts(spark):
    """With cheap insertions a lone question gets an empty answer."""
    turns = spark.createDataFrame([(1, 0, "user", "A question?"), (1, 1, "user", "Again?")], "conv_id int, turn int, role string, text string")
    rows = repair_turns(number_turns(turns), Prices(rerole=9, delete=9, insert=1)).orderBy("step").collect()
    assert [(r.edit, r.new_role, r.text, r.turn, r.cost) for r in rows] == [
        ("K", "user", "A question?", 0, 0), ("I", "assistant", "", None, 1), ("K", "user", "Again?", 1, 0), ("I", "assistant", "", None, 1),
    ]
