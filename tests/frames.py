"""Helpers that compare a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)
        except (TypeError, ValueError):
            return v
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in sorted(v.items())}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, rtol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=1e-9)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rtol) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rtol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[dict]:
    return [{k: _norm(v) for k, v in r.asDict(recursive=True).items()} for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[dict]:
    rel = con.sql(sql)
    cols = rel.columns
    out = []
    for tup in rel.fetchall():
        row = {}
        for c, v in zip(cols, tup):
            if isinstance(v, dict) and set(v.keys()) == {"key", "value"}:
                v = dict(zip(v["key"], v["value"]))
            row[c] = _norm(v)
        out.append(row)
    return out


def mismatches(left: list[dict], right: list[dict], key: list[str], rtol: float = 1e-9, limit: int = 5):
    """Differences between two row lists keyed by ``key`` (empty list when equal)."""
    def index(rows):
        idx = {}
        for r in rows:
            idx.setdefault(tuple(r[k] for k in key), []).append(r)
        return idx
    li, ri = index(left), index(right)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for k in sorted(set(li) | set(ri), key=str):
        a, b = li.get(k, []), ri.get(k, [])
        if len(a) != len(b):
            problems.append(f"key {k}: {len(a)} vs {len(b)} rows")
        else:
            for x, y in zip(a, b):
                for c in x:
                    if c in y and not _close(x[c], y[c], rtol):
                        problems.append(f"key {k} column {c}: {x[c]!r} != {y[c]!r}")
        if len(problems) >= limit:
            break
    return problems
