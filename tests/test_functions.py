"""Column functions: snapshot dates, calendar dates and the comparison
rules.  Values are invented for the tests."""

import datetime as dt

from snapdelta.functions import (
    calendar_date,
    differs,
    differs_null_safe,
    is_calendar_date,
    is_snapshot_date,
    snapshot_date,
    snapshot_date_text,
)

DATES = [
    ("20250426", True, 20250426, dt.date(2025, 4, 26)),
    ("20250230", True, 20250230, None),
    ("2025-04-26", False, None, None),
    ("26/04/2025", False, None, None),
    ("202504", False, None, None),
    ("", False, None, None),
    ("20250426\n", False, None, None),
    (" 20250426", False, None, None),
    ("٢٠٢٥٠٤٢٦", False, None, None),
    (None, None, None, None),
]


def test_snapshot_and_calendar_dates(spark):
    df = spark.createDataFrame([(d[0],) for d in DATES], "a string")
    rows = df.select(
        "a", is_snapshot_date("a"), snapshot_date("a"), calendar_date("a"), is_calendar_date("a")
    ).collect()
    got = {r[0]: tuple(r[1:]) for r in rows}
    for text, eight, as_int, as_date in DATES:
        assert got[text] == (eight, as_int, as_date, as_date is not None), text


def test_date_text_is_zero_padded(spark):
    df = spark.createDataFrame([(20250426,), (202504,)], "d int")
    assert [r[0] for r in df.select(snapshot_date_text("d")).collect()] == ["20250426", "00202504"]
    assert spark.range(1).select(snapshot_date_text(1)).first()[0] == "00000001"


def test_comparison_rules(spark):
    pairs = [("a", "a"), ("a", "A"), ("a", None), (None, "a"), (None, None), ("a ", "a")]
    df = spark.createDataFrame(pairs, "x string, y string")
    rows = df.select(differs("x", "y"), differs_null_safe("x", "y")).collect()
    assert [tuple(r) for r in rows] == [
        (False, False), (True, True), (False, True), (False, True), (False, False), (True, True)
    ]
