"""Signals whose window lengths are data equal those of frames with fixed lengths."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import indicators as IND
from tidemark.operators import signals as S

SPEC = "bt_id long, portfolio_id long, strategy string, short_window long, long_window long, lookback long, threshold double, order_size double"


@pytest.fixture(scope="module")
def bars(spark):
    """Made-up prices: random walks, one of them level for long, and one ticker with few bars."""
    rng, rows = random.Random(5), []
    for ticker, n in (("AAA", 260), ("BBB", 260), ("CCC", 9)):
        price = 50.0
        for day in range(n):
            price = price if ticker == "BBB" and day % 80 < 40 else max(1.0, round(price * rng.uniform(0.95, 1.05), 2))
            rows.append((ticker, dt.date(2024, 1, 1) + dt.timedelta(day), price, price + rng.random(), price - rng.random()))
    return spark.createDataFrame(rows, "ticker string, date date, close double, high double, low double").cache()


def _signals(spark, bars, specs, **kw):
    univ = bars.select(F.lit(1).cast("long").alias("portfolio_id"), "ticker").distinct()
    return S.signal_rows(spark.createDataFrame(specs, SPEC), univ, bars, **kw)


def _same(got, want):
    got, want = (sorted(map(tuple, df.collect())) for df in (got, want))
    assert got == want and got


def test_crossovers_equal_fixed_frames(spark, bars):
    got = _signals(spark, bars, [(1, 1, "ma_crossover", 20, 30, None, None, 1.0)])
    _same(got.select("ticker", "date", "action"), S.ticker_crossover_signals(bars).select("ticker", "date", "action"))


def test_reversals_momentum_and_breakouts_equal_fixed_frames(spark, bars):
    z = (F.col("close") - IND.sma(7)) / F.when(IND.std_samp(7) != 0, IND.std_samp(7))
    change = IND.momentum(7)
    high, low = IND.channel_high(7), IND.channel_low(7)
    rules = {"mean_reversion": (1.2, F.when(z < -1.2, "BUY").when(z > 1.2, "SELL").otherwise("HOLD")),
             "momentum": (0.05, F.when(change > 0.05, "BUY").when(change < -0.05, "SELL")),
             "breakout": (None, F.when(F.col("close") > high, "BUY").when(F.col("close") < low, "SELL").otherwise("HOLD"))}
    for strategy, (threshold, action) in rules.items():
        got = _signals(spark, bars, [(1, 1, strategy, None, None, 7, threshold, 1.0)])
        want = bars.select("ticker", "date", "close", action.alias("action")).where("action is not null")
        _same(got.select("ticker", "date", "close", "action"), want)
        orders = _signals(spark, bars, [(1, 1, strategy, None, None, 7, threshold, 1.0)], holds=False)
        _same(orders.select("ticker", "date", "close", "action"), want.where("action <> 'HOLD'"))


def test_the_plan_does_not_grow_with_the_window_lengths(spark, bars):
    def plan(lengths):
        specs = [(n, 1, "mean_reversion", None, None, n, 2.0, 1.0) for n in lengths]
        return len(_signals(spark, bars, specs)._jdf.queryExecution().analyzed().toString().splitlines())

    assert plan([5]) == plan(range(5, 101))


def test_a_strategy_frames_only_what_it_looks_at(spark, bars):
    plan = _signals(spark, bars, [(1, 1, "momentum", None, None, 7, 0.05, 1.0)])._jdf.queryExecution().analyzed().toString()
    assert "first(close" in plan and not any(f"{other}(" in plan for other in ("stddev_samp", "avg", "max", "min"))


def test_window_pairs_share_the_means_of_their_lengths(spark, bars):
    pairs = [(a, b) for a in (5, 10, 15) for b in (20, 40)]
    got = _signals(spark, bars, [(i, 1, "ma_crossover", a, b, None, None, 1.0) for i, (a, b) in enumerate(pairs)])
    for a, b in pairs:
        _same(got.where(f"short_window = {a} and long_window = {b}").select("ticker", "date", "action"),
              S.ticker_crossover_signals(bars, a, b).select("ticker", "date", "action"))
    sets = spark.createDataFrame([("AAA", a, b) for a, b in pairs], "ticker string, short_window long, long_window long")
    numbered = bars.withColumn("pos", F.row_number().over(IND.by_ticker()))
    rows = S._with_means(numbered, sets).select("pos", F.size("means").alias("n")).collect()
    assert len(rows) == 260 and {r.n for r in rows} == {5}
