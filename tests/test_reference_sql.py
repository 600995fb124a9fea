"""Every job that has a reference SQL statement returns what the statement returns.

The statements run in DuckDB over the same parquet tables, registered under
their own names.  Both the smallest scale and the odd tables (nulls, repeated
rows, repeated keys) are compared, so the dirty-data rules are exercised too.
"""

from __future__ import annotations

import os

import pytest

import frames
from tidemark.plans import experiments, learning, market, reference_sql, vision
from tidemark.streaming import bars as stream_bars
from tidemark.streaming import metrics as stream_metrics

_MODULES = (market, vision, experiments, learning, stream_bars, stream_metrics)


def _job(name):
    for mod in _MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def _sort_key(row: dict):
    def coarse(v):
        if isinstance(v, float):
            return round(v, 3)
        if isinstance(v, dict):
            return sorted((k, coarse(x)) for k, x in v.items())
        if isinstance(v, list):
            return [coarse(x) for x in v]
        return v
    return repr([coarse(row[c]) for c in sorted(row)])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    df = _job(name)(spark, source)
    con = frames.duck_connection(source)
    rel = con.sql(reference_sql.statement(name))
    assert rel.columns == df.columns
    got = sorted(frames.rows_of_spark(df), key=_sort_key)
    want = sorted(frames.rows_of_duck(con, reference_sql.statement(name)), key=_sort_key)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want)
           if not all(frames._close(g[c], w[c], 1e-9) or _both_small(g[c], w[c]) for c in g)]
    assert not bad, bad[:3]


def _both_small(a, b):
    # values that are zero up to floating noise (a drawdown of 1e-13, say)
    return isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1e-6
