"""Helpers that turn Spark and DuckDB results into comparable multisets."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(data_dir: str, sql: str) -> collections.Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("raw_reviews", "raw_metadata", "feed_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return collections.Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: collections.Counter, b: collections.Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only left: {only_a}\nonly right: {only_b}"
