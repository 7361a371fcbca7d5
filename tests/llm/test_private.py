"""Personal data: every address, number and name here is made up for the tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapdelta.llm.private import find_private_data, luhn, masked, private_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append((kind, *m.span()))
    return out


PIECES = ["a", "b.c", "@", "@@", ".", "-", "_", " ", "+", "(", ")", "1", "255", "256", "0007", "10.1.2.3", "4111 1111 1111 1111", "x@y.zz", "é", "\n", "+1 (017) 555-7713"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_certain_kinds_match_the_plain_patterns(text):
    found = [s[:3] for s in private_spans(text) if s[0] in PLAIN]
    assert found == plain_spans(text)


def test_luhn():
    assert luhn("4111 1111 1111 1111") and not luhn("4111 1111 1111 1112")


@pytest.mark.parametrize(("text", "expected"), [
    ("IBAN DE89 3704 0044 0532 0130 00 THANKS", [("iban", "DE89 3704 0044 0532 0130 00")]),
    ("GB82WEST12345698765432", [("iban", "GB82WEST12345698765432")]),
    ("GB82WEST12345698765431 DE8937040044053201300", []),
    ("call me: (017) 555-7713", [("local_phone", "(017) 555-7713")]),
    ("rows 017 555-7713", []),
    ("phone +1 (017) 555-7713", [("phone", "+1 (017) 555-7713")]),
])
def test_checksums_and_context(text, expected):
    assert [(kind, text[a:b]) for kind, a, b, _ in private_spans(text)] == expected


def test_context_moves_the_score():
    scores = [private_spans(before + "10.1.2.3")[0][3] for before in ("server ", "", "version ")]
    assert scores == [0.9, 0.6, 0.3]


def test_find_and_mask(spark):
    long = "a" * 200_000 + "1" * 200_000
    texts = [None, "", "É a@b.cd and 10.1.2.3!", long, "a@b.cd", "+1 (017) 555-7713, 4111111111111111"]
    docs = spark.createDataFrame([*enumerate(texts), (4, "a@b.cd"), (None, "a@b.cd")], "doc_id int, text string").withColumn("spans", F.lit(1))
    found = find_private_data(docs).select("doc_id", masked(F.col("text"), F.col("spans")))
    expected = [(0, None), (1, ""), (2, "É <email> and <ip>!"), (3, long), (4, "<email>"), (4, "<email>"), (5, "<phone>, <card>"), (None, "<email>")]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert find_private_data(docs.where("false")).count() == 0
