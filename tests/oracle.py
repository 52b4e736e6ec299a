"""Compare a Spark result with DuckDB running a statement over the same tables.

Rows are compared as bags: both sides are sorted on every column, floats are
compared with a relative tolerance, and column names must match in order.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["team_games", "dim_team", "dim_season", "game_reports", "game_reports_flat"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        rows = cur.fetchall()
        return names, rows
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, folder: str, sql: str, float_tol: float = 1e-6):
    names, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == names, f"columns {spark_df.columns} != {names}"
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g = [tuple(_norm(v) for v in r) for r in got]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if Counter(g) == Counter(e):
        return
    g.sort(key=_key)
    e.sort(key=_key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=float_tol, abs_tol=float_tol), f"{a} != {b}"
            else:
                assert x == y, f"{a} != {b}"
