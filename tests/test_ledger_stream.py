"""A backtest settled batch by batch equals the same backtest settled in one piece."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from tidemark.operators import ledger as L


def _orders(seed: int, n_days: int = 40):
    rng = random.Random(seed)
    rows = []
    for day in range(n_days):
        date = dt.date(2024, 1, 1) + dt.timedelta(days=day)
        for rank, ticker in enumerate(["AAA", "BBB", "CCC"], start=1):
            if rng.random() < 0.7:
                action = "BUY" if rng.random() < 0.6 else "SELL"
                # quarter-unit prices keep every sum exact
                price = rng.randint(4, 400) / 4
                rows.append((1, ticker, date, price, action, 2500.0 if action == "BUY" else 0.0))
    return rows


def test_streamed_settlement_equals_whole_frame(spark):
    rows = _orders(7)
    signals = spark.createDataFrame(
        rows, "bt_id long, ticker string, date date, close double, action string, quantity double")
    specs = spark.createDataFrame([(1, 10, 10000.0, 0.5)],
                                  "bt_id long, portfolio_id long, initial_cash double, position_cap double")
    univ = spark.createDataFrame([(10, "AAA", 1), (10, "BBB", 2), (10, "CCC", 3)],
                                 "portfolio_id long, ticker string, ticker_rank int")
    whole = pd.DataFrame(rows, columns=["bt_id", "ticker", "date", "close", "action", "quantity"])
    whole["ticker_rank"] = whole["ticker"].map({"AAA": 1, "BBB": 2, "CCC": 3})
    whole["initial_cash"], whole["position_cap"] = 10000.0, 0.5
    want = L.settle_orders(whole.sort_values(["date", "ticker_rank"]).reset_index(drop=True))
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        # scramble the input order: settlement order comes from the sort, not the input
        got = (L.trade_ledger(signals.repartition(5).orderBy("close"), specs, univ)
               .toPandas().sort_values("seq").reset_index(drop=True))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert len(want) > 50 and got["error"].isna().all()
    assert list(got["seq"]) == list(range(1, len(want) + 1))
    for col in ["ticker", "action", "shares", "cash_after", "position_after"]:
        assert list(got[col]) == list(want[col]), col


def test_out_of_order_batch_fails_the_backtest_only():
    account = L.Account(1, 1000.0, 1.0)
    first = pd.DataFrame({"date": [dt.date(2024, 1, 2)], "ticker_rank": [1], "ticker": ["A"],
                          "action": ["BUY"], "close": [10.0], "quantity": [100.0]})
    account.settle(first)
    late = first.assign(date=[dt.date(2024, 1, 1)])
    try:
        account.settle(late)
    except ValueError:
        pass
    else:
        raise AssertionError("an earlier order after a later one must be refused")
    out = list(L._settle_stream((2,), iter([first.assign(initial_cash=1000.0, position_cap=1.0), late])))
    assert out[-1]["action"].tolist() == ["ERROR"]
