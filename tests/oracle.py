"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, source_dir: str) -> tuple:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalize(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_matches_sql(df, sql: str, source_dir: str, ordered_by: list | None = None):
    """Same columns and the same multiset of rows; ``ordered_by`` also checks row order."""
    columns, expected = duckdb_rows(sql, source_dir)
    actual = [tuple(r) for r in df.collect()]
    assert list(df.columns) == columns, (df.columns, columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    got, want = normalize(actual), normalize(expected)
    for g, w in zip(got, want):
        assert g == w, (g, w)
    if ordered_by:
        idx = [columns.index(c) for c in ordered_by]
        assert [tuple(_norm(r[i]) for i in idx) for r in actual] == \
            [tuple(_norm(r[i]) for i in idx) for r in expected]
