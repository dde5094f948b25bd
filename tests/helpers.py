"""Shared helpers: run DuckDB statements over the feed tables and compare
row multisets with a float tolerance."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

FEED_TABLES = ["order_lines", "order_json", "customer_sheet", "product_catalog", "order_returns"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 6) + 0.0
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def duck(folder: str, sql: str) -> tuple[list[tuple], list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return rows, [d[0] for d in con.description]


def assert_same(df, folder: str, sql: str) -> None:
    expected, cols = duck(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = normalized(df.collect())
    exp = normalized(expected)
    assert len(got) == len(exp)
    assert got == exp
