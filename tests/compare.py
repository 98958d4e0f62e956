"""Multiset comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

LANDING = ["stat_csv_lines", "game_lines", "matchup_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def rows_of_spark(df, places: int = 6) -> Counter:
    return Counter(tuple(_norm(x, places) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str, columns: list[str], places: int = 6) -> Counter:
    cols = ", ".join(f'"{c}"' for c in columns)
    rel = con.execute(f"SELECT {cols} FROM ({sql})")
    return Counter(tuple(_norm(x, places) for x in r) for r in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in sql ({sum((b - a).values())}): {only_b}"
