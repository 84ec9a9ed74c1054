"""Comparison of a Spark result with rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tests.conftest import TABLES


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6) if not math.isnan(v) else "nan")
    if v is None:
        return ("", "")
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", str(v))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(df, data_dir: str, sql: str, tol: float = 1e-9) -> int:
    """Spark rows equal DuckDB rows as a multiset (column names in order)."""
    cols, expected = duck_rows(data_dir, sql)
    assert list(df.columns) == cols, (list(df.columns), cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    key = lambda r: tuple(_norm(v) for v in r)
    got_s, exp_s = sorted(got, key=key), sorted(expected, key=key)
    for g, e in zip(got_s, exp_s):
        assert all(_close(a, b, tol) for a, b in zip(g, e)), (g, e)
    return len(got)
