"""Signals of the four catalog strategies for many backtests at once.

Signals depend only on a ticker's bars and the strategy's parameters, never on
the portfolio or the request, so they are computed once per distinct
(parameter set, ticker) and then joined to every backtest that uses them.  A
grid search over 46 window pairs for all portfolios therefore costs one signal
pass per (ticker, pair), however many portfolios hold the ticker.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.operators.catalog import STRATEGIES
from tidemark.operators.indicators import by_ticker, last_rows, row_back, rows_before
from tidemark.operators.joins import fan_out, keep_keys, shuffle_width
from tidemark.session import materialize

SIGNAL_KEY = ["strategy", "short_window", "long_window", "lookback", "threshold"]
TIE_RTOL = 1e-12


def _crossover_side(s: Column, l: Column) -> Column:
    tie = F.abs(s - l) <= F.lit(TIE_RTOL) * F.greatest(F.abs(s), F.abs(l))
    return (F.when(s.isNull() | l.isNull() | tie, F.lit(None).cast("string"))
            .when(s > l, "BUY").when(s < l, "SELL"))


def _mean(key: list[str], n: Column) -> Column:
    return F.when(F.col("pos") >= n, F.avg("close").over(last_rows(key, n)))


def _with_means(bars: DataFrame, sets: DataFrame) -> DataFrame:
    """Bars with ``means``: from each window length that a parameter set of the ticker uses to the mean close.

    Pairs of windows share their lengths, so each length is framed once and not in every pair.
    """
    lengths = sets.select("ticker", F.explode(F.array("short_window", "long_window")).alias("n")).distinct()
    means = fan_out(bars, lengths, "ticker").select("ticker", "pos", "date", "close", "n", _mean(["ticker", "n"], F.col("n")).alias("mean"))
    return means.groupBy("ticker", "pos").agg(
        F.first("date").alias("date"), F.first("close").alias("close"), F.map_from_entries(F.collect_list(F.struct("n", "mean"))).alias("means"))


def _actions(strategy: str) -> Column:
    """Label of each bar of a parameter set; every strategy frames only the rows that it looks at."""
    key, close = ["ticker", "set"], F.col("close")
    if strategy == "ma_crossover":
        return _crossover_side(F.col("means")[F.col("short_window")], F.col("means")[F.col("long_window")])
    n, threshold = F.col("lookback"), F.col("threshold")
    if strategy == "momentum":
        prev = F.first("close").over(row_back(key, n))
        change = F.when(prev != 0, close / prev - F.lit(1.0))
        return F.when(change > threshold, "BUY").when(change < -threshold, "SELL")
    if strategy == "mean_reversion":
        deviation = F.when(F.col("pos") >= n, F.stddev_samp("close").over(last_rows(key, n)))
        z = F.when(deviation != 0, (close - _mean(key, n)) / deviation)
        return F.when(z < -threshold, "BUY").when(z > threshold, "SELL").otherwise("HOLD")
    before, full = rows_before(key, n), F.col("pos") > n
    return (F.when(full & (close > F.max("high").over(before)), "BUY")
            .when(full & (close < F.min("low").over(before)), "SELL").otherwise("HOLD"))


def signal_rows(specs: DataFrame, univ: DataFrame, clean: DataFrame, holds: bool = True) -> DataFrame:
    """Signals per (signal key, ticker, date) with that day's close.

    ``action`` is BUY, SELL or HOLD (HOLD only for mean reversion and
    breakout, which label every bar, and only with ``holds``).  Crossover rows are
    kept only where the side changes; momentum rows only where the condition holds.
    """
    needs = (specs.join(univ.select("portfolio_id", "ticker"), "portfolio_id")
             .select(*SIGNAL_KEY, "ticker").distinct())
    # a short number for each parameter set of a ticker keeps the sorts below cheap;
    # the table is written once, as each strategy reads and counts it
    numbered = needs.withColumn("set", F.row_number().over(Window.partitionBy("ticker").orderBy(*SIGNAL_KEY)))
    needs = materialize(specs.sparkSession, numbered, "signal_sets")
    # indicators only for tickers some backtest holds: the semi-join runs before
    # the windows, so unheld tickers are never sorted or framed.  The explicit
    # partition count keeps the ticker shuffle at full width: the rows fan out
    # by parameter set after it, so sizing it by its input (as adaptive
    # coalescing does) would put every expanded row into a handful of tasks.
    # The indicator windows, the expansion and the crossover window all reuse
    # this one partitioning.
    held = keep_keys(clean, needs, "ticker").repartition(shuffle_width(clean), "ticker")
    bars = held.select("ticker", "date", "close", "high", "low", F.row_number().over(by_ticker()).alias("pos"))

    def labelled(strategy: str) -> DataFrame:
        # the bars stream through in their ticker partitioning and fan out there
        sets = needs.where(F.col("strategy") == strategy)
        framed = _with_means(bars, sets) if strategy == "ma_crossover" else bars
        rows = fan_out(framed, sets, "ticker").select(*SIGNAL_KEY, "ticker", "set", "pos", "date", "close", _actions(strategy).alias("action"))
        rows = rows.where(F.col("action").isNotNull() if holds else F.col("action").isin("BUY", "SELL"))
        if strategy == "ma_crossover":
            # emit only when the side differs from the ticker's previous side
            before = F.lag("action").over(Window.partitionBy("ticker", "set").orderBy("pos"))
            rows = rows.withColumn("_emit", ~F.col("action").eqNullSafe(before)).where("_emit")
        return rows.select(*SIGNAL_KEY, "ticker", "date", "close", "action")

    used = {row["strategy"] for row in needs.select("strategy").distinct().collect()}
    return reduce(DataFrame.unionByName, [labelled(s) for s in STRATEGIES if s in used] or [labelled(STRATEGIES[0])])


def backtest_signals(specs: DataFrame, univ: DataFrame, clean: DataFrame, holds: bool = True) -> DataFrame:
    """Signals per backtest: (bt_id, ticker, date, close, action, quantity)."""
    sig = signal_rows(specs, univ, clean, holds).alias("sig")
    legs = specs.join(univ.select("portfolio_id", "ticker"), "portfolio_id").alias("leg")
    cond = ([F.col(f"leg.{k}").eqNullSafe(F.col(f"sig.{k}")) for k in SIGNAL_KEY]
            + [F.col("leg.ticker") == F.col("sig.ticker")])
    joined = legs.join(sig, cond)
    qty = F.when(F.col("sig.action") == "BUY", F.col("leg.order_size")).otherwise(F.lit(0.0))
    return joined.select(F.col("leg.bt_id"), F.col("leg.ticker"), F.col("sig.date"), F.col("sig.close"),
                         F.col("sig.action"), qty.alias("quantity"))


def ticker_crossover_signals(clean: DataFrame, short: int = 20, long: int = 30,
                             order_size: float = 10_000.0) -> DataFrame:
    """Crossover orders per ticker over its own clean bars, independent of portfolios.

    (ticker, date, action, quantity): BUY of ``order_size`` when the short
    mean moves above the long mean, SELL when below, only on a change of side.
    """
    from tidemark.operators.indicators import sma

    side = _crossover_side(sma(short), sma(long))
    labelled = (clean.select("ticker", "date", "close").select("ticker", "date", side.alias("action"))
                .filter(F.col("action").isNotNull()))
    w = Window.partitionBy("ticker").orderBy("date")
    changed = ~F.col("action").eqNullSafe(F.lag("action").over(w))
    qty = F.when(F.col("action") == "BUY", F.lit(float(order_size))).otherwise(F.lit(0.0))
    return (labelled.withColumn("_emit", changed).filter("_emit")
            .select("ticker", "date", "action", qty.alias("quantity")))
