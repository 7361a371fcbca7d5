"""Rows set aside before a shuffle, on rows made up for the tests."""

import pytest

from snapdelta.entities import REGISTRY_COLUMNS
from snapdelta.operators.membership import MARK_ROWS, possibly_repeated
from snapdelta.plans import registry
from snapdelta.session import fresh_dir
from tests.helpers import normalise

KEYS = ["day", "key"]


@pytest.mark.parametrize("mark_rows", [MARK_ROWS, 1])
@pytest.mark.parametrize("counted", [False, True])
def test_rows_with_repeated_keys_are_kept(spark, mark_rows, counted):
    again = [("1", "a", "x"), ("1", "a", "y"), ("2", None, "x"), ("2", None, "x"), (None, None, None), (None, None, "z"), ("2", "", "x"), ("2", "", None)]
    once = [(str(i % 3), f"k{i}", "x") for i in range(500)] + [("2", "a", "x"), ("1", None, "x")]
    rows = spark.createDataFrame(again + once, "day string, key string, name string")
    counts = rows.groupBy(*KEYS).count().withColumnRenamed("count", "n") if counted else None
    found = normalise(possibly_repeated(rows, KEYS, counts, mark_rows).collect())
    assert normalise(again) <= found <= normalise(again + once)
    if mark_rows == MARK_ROWS:
        assert found.total() < len(again) + 5
    assert possibly_repeated(rows.where("false"), KEYS).count() == 0


@pytest.fixture
def no_adaptive(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_repeated_registry_rows(spark, no_adaptive):
    """Missing keys count as one key of a date, and dates as they are stored."""
    tail = ("0001", "A", "ATIVA", "ABERTA")
    rows = [("20250301", "1", "1a", *tail)] * 2 + [("20250301", "1", "1a", "0001", None, "ATIVA", "ABERTA"), ("20250301", "1", "1b", *tail)]
    rows += [("20250308", "1", "1a", *tail), ("20250308", None, None, *tail), ("20250308", None, None, *tail), ("20250308", "2", None, "0002", *tail[1:])]
    rows += [("", None, None, None, None, None, None), (None, "1", "1a", *tail), (None, "1", "1a", "0002", *tail[1:])]
    folder = fresh_dir(spark, "tables")
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)).write.parquet(f"{folder}/registry_snapshots.parquet")
    profile = registry.snapshot_profile(spark, folder)
    assert normalise(profile.collect()) == normalise([
        ("20250301", 4, 1, 2, 0, 1, 1, 1), ("20250308", 4, 2, 1, 3, 0, 1, 1), ("", 1, 0, 0, 1, 1, 0, 0),
    ])
    assert {kind for _, kind in profile.dtypes[1:]} == {"bigint"}
    conflicts = registry.conflicting_duplicates(spark, folder)
    assert normalise(conflicts.collect()) == normalise([("20250301", "1a", 3, 2)])
    # The counts of establishments are shuffled once, and whole rows only if they have a mark.
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (profile, conflicts)]
    assert "ReusedExchange" in plans[0]
    assert all("getbit(_marks" in plan for plan in plans)
