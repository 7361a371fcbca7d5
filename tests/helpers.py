"""Shared test helpers: a local session, DuckDB views over a folder of
Parquet tables, and multiset comparison of results."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "snapdelta" / "plans" / "sql"


def data_dir(scale: str) -> str:
    """A folder of input tables below ``TEST_DATA_DIR`` (sf0.001, odd, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = Path(path).stem
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(folder: str, sql: str):
    con = duck(folder)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def assert_same_rows(df, folder: str, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset, columns in order."""
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalise(df.collect())
    want = normalise(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
