"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["quote_rows", "raw_payloads", "landed_files", "fetch_requests", "pipeline_runs"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0)
        return ("num", float(v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("seq", tuple(_norm(x) for x in v))
    return ("val", v)


def _key(row):
    return tuple((k, str(x)) for k, x in row)


def _close(a, b, rel=1e-9):
    if a == b:
        return True
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-12)
    if a[0] == "seq" and b[0] == "seq" and len(a[1]) == len(b[1]):
        return all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return False


def rounded_key(row):
    out = []
    for kind, v in row:
        if kind == "num":
            out.append((kind, round(v, 6) if abs(v) < 1e12 else float(f"{v:.9g}")))
        else:
            out.append((kind, v))
    return _key(out)


def assert_same_rows(spark_rows, duck_rows, rel=1e-9):
    """Same multiset of rows, doubles compared with a relative tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=rounded_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=rounded_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert _close(x, y, rel), f"rows differ:\n spark  {a}\n duckdb {b}"
