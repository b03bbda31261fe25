"""Comparison helpers: run reference SQL in DuckDB over a table folder and compare row multisets."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    return [d[0] for d in res.description], [tuple(norm(v) for v in r) for r in res.fetchall()]


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=sort_key) == sorted(b, key=sort_key)
