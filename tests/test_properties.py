"""Laws that hold for any delivery: ledger bounds, valuation identity, alternation,
splits, and independence of a backtest from the batch it runs in."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from tidemark.operators import signals as S
from tidemark.plans import learning, market


def test_ledger_never_overdraws_or_shorts(spark, sf001):
    ledger = market.trade_ledger(spark, sf001).toPandas()
    assert len(ledger) > 0
    assert (ledger["cash_after"] >= -1e-9).all()
    assert (ledger["shares"] >= 0).all()
    failed = ledger["action"].str.endswith("(FAILED)")
    assert (ledger.loc[failed, "shares"] == 0).all()
    # holdings rebuilt from the fills never go negative, and a SELL empties the position
    for (_, _), g in ledger.sort_values("seq").groupby(["request_id", "ticker"]):
        held = 0
        for action, shares in zip(g["action"], g["shares"]):
            if action == "BUY":
                held += shares
            elif action == "SELL":
                assert shares == held
                held = 0
            assert held >= 0
    # seq numbers each request's orders 1..n without gaps
    for _, g in ledger.groupby("request_id"):
        assert sorted(g["seq"]) == list(range(1, len(g) + 1))


def test_value_is_cash_plus_holdings_at_asof_closes(spark, sf001):
    """Recompute every curve row from the ledger and the as-of closes, row by row."""
    ledger = market.trade_ledger(spark, sf001).toPandas()
    curve = market.equity_curve(spark, sf001).toPandas()
    params = market.resolved_strategy_params(spark, sf001).toPandas().set_index("request_id")
    asof = market.asof_closes(spark, sf001).toPandas()
    checked = 0
    for rid, days in curve.groupby("request_id"):
        pid = params.loc[rid, "portfolio_id"]
        cash0 = params.loc[rid, "initial_cash"]
        orders = ledger[ledger["request_id"] == rid].sort_values("seq")
        prices = asof[asof["portfolio_id"] == pid]
        for date, cash, value in zip(days["date"], days["cash"], days["portfolio_value"]):
            done = orders[orders["date"] <= date]
            want_cash = done["cash_after"].iloc[-1] if len(done) else cash0
            held: dict[str, int] = {}
            for action, ticker, shares in zip(done["action"], done["ticker"], done["shares"]):
                if action == "BUY":
                    held[ticker] = held.get(ticker, 0) + shares
                elif action == "SELL":
                    held[ticker] = 0
            day = prices[prices["date"] == date].set_index("ticker")["close"]
            holdings = sum(n * day.get(t, float("nan")) for t, n in held.items()
                           if n and not pd.isna(day.get(t, float("nan"))))
            assert math.isclose(cash, want_cash, rel_tol=1e-12, abs_tol=1e-9)
            assert math.isclose(value, want_cash + holdings, rel_tol=1e-9, abs_tol=1e-6)
            checked += 1
    assert checked == len(curve) > 0


def test_crossover_sides_alternate_per_ticker(spark, sf001):
    clean = market.clean_bars(spark, sf001)
    sig = S.ticker_crossover_signals(clean, 5, 20).toPandas()
    assert len(sig) > 0
    for _, g in sig.sort_values("date").groupby("ticker"):
        actions = list(g["action"])
        assert all(a != b for a, b in zip(actions, actions[1:]))


def test_splits_are_disjoint_and_cover_every_complete_row(spark, sf001):
    splits = learning.train_valid_test_split(spark, sf001).toPandas()
    assert not splits.duplicated(["dataset", "id"]).any()
    toy = pd.read_parquet(f"{sf001}/toy_samples.parquet")
    assert set(splits.loc[splits["dataset"] == "toy", "id"]) == set(toy["row_id"])
    wine = pd.read_parquet(f"{sf001}/wine_samples.parquet")
    complete = wine[learning.WINE_FEATURES].notna().all(axis=1)
    assert set(splits.loc[splits["dataset"] == "wine", "id"]) == set(wine.loc[complete, "sample_id"])
    assert set(splits.loc[splits["dataset"] == "wine", "split"]) == {"train", "val", "test"}


def test_a_backtest_alone_equals_it_in_a_batch(spark, sf001):
    resolved = market.resolved_strategy_params(spark, sf001)
    batch = market.summarize_requests(spark, sf001, resolved).toPandas().set_index("request_id")
    ok = batch[batch["status"] == "ok"]
    assert len(ok) > 0
    for rid in ok.index[:3]:
        alone = market.summarize_requests(spark, sf001, resolved.filter(F.col("request_id") == int(rid)))
        row = alone.toPandas().set_index("request_id").loc[rid]
        for col in ["total_return", "annualized_return", "max_drawdown", "sharpe_ratio",
                    "benchmark_return", "outperformance", "trades"]:
            assert row[col] == batch.loc[rid, col], (rid, col)


def test_clean_and_rejected_bars_account_for_every_raw_row(spark, sf001, odd):
    for source in (sf001, odd):
        raw = spark.read.parquet(f"{source}/bars.parquet").count()
        clean = market.ingest_price_bars(spark, source)
        rejected = market.price_bar_rejects(spark, source)
        assert clean.count() + rejected.count() == raw
        # one clean bar per (ticker, date), with a usable key
        dupes = clean.groupBy("ticker", "date").count().filter("count > 1").count()
        assert dupes == 0
        assert clean.filter(F.col("ticker").isNull() | (F.col("ticker") == "") | F.col("date").isNull()).count() == 0
