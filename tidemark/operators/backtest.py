"""Many backtests in one job.

A backtest spec is a row (bt_id, portfolio_id, strategy, parameters...).
Requests, the multi-strategy comparison and the window grid search all build
spec tables and share this engine:

    clean bars -> universe, calendar, as-of closes
    specs -> signals (deduplicated per parameter set) -> ledger -> equity curve
    (portfolio, cash) -> buy-and-hold trades -> benchmark curve
    both curves -> performance summary -> comparison
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import session as SESSION
from tidemark.functions.numeric import round2
from tidemark.operators import ledger as L
from tidemark.operators import performance as P
from tidemark.operators import signals as S
from tidemark.operators import universe as U
from tidemark.operators import valuation as V


@dataclass
class Market:
    """Clean bars with the derived universe tables of every portfolio."""

    clean: DataFrame
    members: DataFrame
    univ: DataFrame

    @classmethod
    def build(cls, clean: DataFrame, portfolios: DataFrame) -> "Market":
        # a few rows out of all bars, read again by nearly every step
        members = SESSION.materialize(clean.sparkSession, U.portfolio_members(portfolios, clean), "portfolio_members")
        return cls(clean, members, U.universe(members))

    @cached_property
    def calendar(self) -> DataFrame:
        """Trading dates of each portfolio, written once, on first use."""
        return SESSION.materialize(self.clean.sparkSession, U.portfolio_calendar(self.univ, self.clean), "portfolio_calendar")

    @cached_property
    def asof(self) -> DataFrame:
        """As-of closes: they feed every strategy and benchmark curve, so they are written once, on first use."""
        return SESSION.materialize(self.clean.sparkSession, U.asof_closes(self.univ, self.calendar, self.clean), "asof_closes")


@dataclass
class Backtests:
    """The tables of many backtests, each computed on first use: a benchmark needs no orders, a ledger no closes."""

    market: Market
    specs: DataFrame
    settle: Column | None = None

    @cached_property
    def signals(self) -> DataFrame:
        signals = S.backtest_signals(self.specs, self.market.univ, self.market.clean, holds=False)
        return signals if self.settle is None else signals.where(self.settle)

    @cached_property
    def ledger(self) -> DataFrame:
        """The one Python stage; the curve, the failure list and the trade counts read it, so it is settled once and written."""
        return SESSION.materialize(self.specs.sparkSession, L.trade_ledger(self.signals, self.specs, self.market.univ), "trade_ledger")

    @cached_property
    def curve(self) -> DataFrame:
        settled = self.specs.join(L.failures(self.ledger), "bt_id", "left_anti")
        return V.equity_curve(settled, L.ledger_ok(self.ledger), self.market.calendar, self.market.asof)

    @cached_property
    def bench(self) -> DataFrame:
        return self.specs.select("portfolio_id", "initial_cash").distinct()

    @cached_property
    def bench_trades(self) -> DataFrame:
        """First purchases, a few rows out of all bars, so they are written once."""
        trades = V.buy_and_hold_trades(self.bench, self.market.univ, self.market.calendar, self.market.clean)
        return SESSION.materialize(self.specs.sparkSession, trades, "benchmark_trades")

    @cached_property
    def bench_curve(self) -> DataFrame:
        return V.buy_and_hold_curve(self.bench, self.bench_trades, self.market.asof)


def yearly(market: Market) -> Market:
    """Make each portfolio and year a portfolio of its own, with the number portfolio_id * 10000 + year.

    A year knows the members priced by its end, its own calendar dates, and closes
    as of all bars so far.
    """
    key = (F.col("portfolio_id") * 10_000 + F.year("date")).alias("portfolio_id")
    years = market.calendar.select("portfolio_id", F.trunc("date", "year").alias("date")).distinct()
    univ = (market.univ.join(years, "portfolio_id").where(F.year("first_date") <= F.year("date"))
            .select(key, "ticker", "first_date", "ticker_rank"))
    out = Market(market.clean, market.members, univ)
    out.calendar = market.calendar.select(key, "date")
    out.asof = market.asof.select(key, "date", "ticker", "close")
    return out


def run(market: Market, specs: DataFrame, settle: Column | None = None) -> Backtests:
    """Signals, ledger, equity curve and benchmark of every spec; a backtest that failed has no curve.

    Where ``settle`` is given, only signals for which it holds become orders.
    """
    return Backtests(market, specs.join(market.univ.select("portfolio_id").distinct(), "portfolio_id", "left_semi"), settle)


def strategy_summary(bt: Backtests) -> DataFrame:
    curve = bt.curve.join(bt.specs.select("bt_id", "initial_cash"), "bt_id")
    return P.performance_summary(curve, ["bt_id"])


def benchmark_summary(bt: Backtests) -> DataFrame:
    return P.performance_summary(bt.bench_curve, ["portfolio_id", "initial_cash"])


def comparison(bt: Backtests) -> DataFrame:
    """Per spec: the four metrics, the benchmark return, outperformance, beats
    flag and the count of filled trades; failed backtests are left out."""
    strat = strategy_summary(bt)
    bench = benchmark_summary(bt).select("portfolio_id", "initial_cash",
                                         F.col("total_return").alias("benchmark_return"))
    trades = (bt.ledger.filter(F.col("action").isin("BUY", "SELL"))
              .groupBy("bt_id").agg(F.count("*").alias("_trades")))
    return (bt.specs.select("bt_id", "portfolio_id", "strategy", "initial_cash")
            .join(strat, "bt_id")
            .join(bench, ["portfolio_id", "initial_cash"], "left")
            .join(trades, "bt_id", "left")
            .select("bt_id", "portfolio_id", "strategy", "total_return", "annualized_return",
                    "max_drawdown", "sharpe_ratio", "benchmark_return",
                    round2(F.col("total_return") - F.col("benchmark_return")).alias("outperformance"),
                    (F.col("total_return") > F.col("benchmark_return")).alias("beats_benchmark"),
                    F.coalesce(F.col("_trades"), F.lit(0)).cast("bigint").alias("trades")))
