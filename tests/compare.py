"""Compare a Spark result with DuckDB running reference SQL on the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["archive_members", "file_processed", "match_outcome", "innings", "players"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, folder: str, sql: str, ordered_by: list[str] | None = None):
    """Same columns and the same multiset of rows; with ``ordered_by``, also
    the same sequence of those columns."""
    cols, expected = duckdb_rows(folder, sql)
    actual = df.collect()
    assert list(df.columns) == cols, (df.columns, cols)
    a, e = normalise(actual), normalise(expected)
    if a != e:
        missing = [r for r in e if r not in set(a)][:5]
        extra = [r for r in a if r not in set(e)][:5]
        raise AssertionError(f"{len(a)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
    if ordered_by:
        idx = [cols.index(c) for c in ordered_by]
        seq_a = [tuple(_norm(r[i]) for i in idx) for r in actual]
        seq_e = [tuple(_norm(r[i]) for i in idx) for r in expected]
        assert seq_a == seq_e, "order differs"
    return len(a)
