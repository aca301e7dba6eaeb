"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["coffee_transactions", "holiday_calendar", "register_export"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (Decimal, float)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(value, int):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def normalized(rows) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def as_multiset(rows) -> list[tuple]:
    return sorted(normalized(rows), key=sort_key)


def close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(got, want, rel=1e-9):
    g, w = as_multiset(got), as_multiset(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for rg, rw in zip(g, w):
        assert len(rg) == len(rw) and all(close(x, y, rel) for x, y in zip(rg, rw)), (
            f"first difference: got {rg} want {rw}"
        )
