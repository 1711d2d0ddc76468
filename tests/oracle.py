"""Compare a Spark DataFrame with DuckDB SQL over the same input tables, as multisets."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every ``*.parquet`` table of ``base`` as a view, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        r = round(f, 6)
        if r == int(r) and abs(r) < 2**53:
            return int(r)
        return float(f"{f:.10g}") if abs(f) >= 1e6 else r
    if isinstance(v, int):
        return v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def compare(df, con, sql: str) -> str | None:
    """None when equal as multisets with the same column names; else a short reason."""
    cols, expected = duck_rows(con, sql)
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:3]
    only_duck = list((b - a).elements())[:3]
    return (f"rows differ: spark {len(got)} duckdb {len(expected)}; "
            f"only in spark {only_spark}; only in duckdb {only_duck}")
