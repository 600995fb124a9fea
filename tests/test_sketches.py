"""Approximate statistics stay within their stated rank and relative error."""

import datetime as dt

import numpy as np

from tidemark.operators import sketches as SK


def test_return_quantiles_within_one_percent_of_rank(spark):
    rng = np.random.default_rng(5)
    rows = []
    for t, n in [("AAA", 2), ("BBB", 300), ("CCC", 2500)]:
        closes = np.cumprod(1 + rng.normal(scale=0.02, size=n)) * 50
        rows += [(t, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    clean = spark.createDataFrame(rows, "ticker string, date date, close double")
    got = {r["ticker"]: r for r in SK.return_quantiles(clean).collect()}
    for t, n in [("AAA", 2), ("BBB", 300), ("CCC", 2500)]:
        closes = np.array([c for tt, _, c in rows if tt == t])
        rets = np.sort(closes[1:] / closes[:-1] - 1)
        assert got[t]["returns"] == n - 1
        for q, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            rank = np.searchsorted(rets, got[t][col], side="right")
            assert abs(rank - q * len(rets)) <= max(1, 0.01 * len(rets)) + 1


def test_active_tickers_within_two_percent(spark):
    rows = [(f"T{i}", dt.date(2021, 1 + (i % 3), 1 + (i % 20))) for i in range(6000)]
    clean = spark.createDataFrame(rows, "ticker string, date date")
    got = {r["month"]: r["tickers"] for r in SK.active_tickers_per_month(clean).collect()}
    for m in range(3):
        assert abs(got[dt.date(2021, 1 + m, 1)] - 2000) <= 0.02 * 2000
