"""Helpers to compare a Spark result with rows from DuckDB or Python as multisets."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter

import duckdb

from telcolake.sources.tables import table_path


def _norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def normalized(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def duckdb_rows(sql: str, tables_dir: str, tables) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables_dir, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def diff(spark_rows, other_rows, columns, limit: int = 5) -> str:
    a = normalized([r.asDict() if hasattr(r, "asDict") else r for r in spark_rows], columns)
    b = normalized(other_rows, columns)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_a}; only in other: {only_b}"
