"""Compare a Spark result with a DuckDB query over the raw tables, as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

RAW_TABLES = ("servers", "event_types", "sessions", "metrics", "app_logs", "security_logs",
              "production_logs", "incident_labels", "alert_history", "request_timings", "server_retirements")


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each raw table of ``source_dir`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or isinstance(v, (bool, str)):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        f = float(v)
        return "nan" if math.isnan(f) else f
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(b))
    return a == b


def differences(df, con: duckdb.DuckDBPyConnection, sql: str) -> str | None:
    """None when ``df`` equals the SQL result on ``df``'s columns; else the first difference."""
    cols = df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    missing = [c for c in cols if c not in names]
    if missing:
        return f"SQL lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    if len(got) != len(want):
        return f"{len(got)} rows, SQL gives {len(want)}"
    for a, b in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return f"first difference: {a} != {b}"
    return None
