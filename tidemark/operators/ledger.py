"""Settle signals against shared cash: the one sequential step of a backtest.

Each purchase depends on the cash left by every earlier order of the same
backtest, across all its tickers, so no prefix sum can compute the ledger.
The work is parallel across backtests: rows are grouped by ``bt_id`` and
each group, which holds only that backtest's BUY and SELL rows, is settled
by a short loop in an Arrow-batched pandas function.  Indicators before and
valuation after stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import shuffle_width

LEDGER_SCHEMA = ("bt_id long, seq long, date date, ticker string, action string, price double, "
                 "shares long, cash_after double, position_after long, error string")


class Account:
    """Cash and holdings of one backtest, carried from one batch of orders to the next."""

    def __init__(self, bt_id: int, cash: float, cap: float):
        self.bt_id = bt_id
        self.cash = cash
        self.cap = cap
        self.held: dict[str, int] = {}
        self.seq = 0
        self.last: tuple | None = None

    def settle(self, rows: pd.DataFrame, check_order: bool = True) -> pd.DataFrame:
        """Settle the next orders, which continue the (date, ticker_rank) order.

        With ``check_order`` the orders must continue that order across calls,
        else a ValueError is raised before anything is settled.

        BUY: budget = min(quantity, cap * (cash + held * price), cash) and shares =
        budget // price (IEEE floor division); it fills if shares >= 1 and the cost
        fits in cash, else it is logged as 'BUY (FAILED)' with 0 shares.  SELL sells
        the whole holding, or is logged as 'SELL (FAILED)' when nothing is held.
        """
        if check_order:
            keys = list(zip(rows["date"], rows["ticker_rank"]))
            if keys and ((self.last is not None and keys[0] < self.last)
                         or any(b < a for a, b in zip(keys, keys[1:]))):
                raise ValueError("orders arrived out of (date, ticker_rank) order")
            if keys:
                self.last = keys[-1]
        cash, cap, held = self.cash, self.cap, self.held
        actions, shares_out, cash_out, pos_out = [], [], [], []
        for ticker, action, price, quantity in zip(rows["ticker"], rows["action"], rows["close"], rows["quantity"]):
            have = held.get(ticker, 0)
            if action == "BUY":
                budget = min(quantity, cap * (cash + have * price), cash)
                shares = int(budget // price)
                cost = shares * price
                if shares >= 1 and cost <= cash:
                    cash -= cost
                    have += shares
                    actions.append("BUY")
                else:
                    shares = 0
                    actions.append("BUY (FAILED)")
            else:
                if have > 0:
                    shares = have
                    cash += have * price
                    have = 0
                    actions.append("SELL")
                else:
                    shares = 0
                    actions.append("SELL (FAILED)")
            held[ticker] = have
            shares_out.append(shares)
            cash_out.append(cash)
            pos_out.append(have)
        self.cash = cash
        n = len(rows)
        first = self.seq + 1
        self.seq += n
        return pd.DataFrame({
            "bt_id": [self.bt_id] * n,
            "seq": range(first, first + n),
            "date": rows["date"].values,
            "ticker": rows["ticker"].values,
            "action": actions,
            "price": rows["close"].values,
            "shares": shares_out,
            "cash_after": cash_out,
            "position_after": pos_out,
            "error": [None] * n,
        })


def settle_orders(rows: pd.DataFrame) -> pd.DataFrame:
    """Settle one backtest's orders, already sorted by (date, ticker_rank)."""
    account = Account(int(rows["bt_id"].iloc[0]), float(rows["initial_cash"].iloc[0]),
                      float(rows["position_cap"].iloc[0]))
    return account.settle(rows, check_order=False)


def _error_row(bt_id: int, exc: Exception) -> pd.DataFrame:
    return pd.DataFrame({
        "bt_id": [bt_id], "seq": [0], "date": [None], "ticker": [None],
        "action": ["ERROR"], "price": [None], "shares": [0], "cash_after": [None],
        "position_after": [0], "error": [f"{type(exc).__name__}: {exc}"],
    })


def _settle_stream(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Settle one backtest batch by batch; only cash and holdings stay in memory.

    One broken backtest must not stop the others: a failure ends its stream
    with an error row, and readers drop every row of a backtest with one.
    """
    bt_id = int(key[0])
    account = None
    try:
        for batch in batches:
            if batch.empty:
                continue
            if account is None:
                account = Account(bt_id, float(batch["initial_cash"].iloc[0]),
                                  float(batch["position_cap"].iloc[0]))
            yield account.settle(batch.reset_index(drop=True))
    except Exception as exc:
        yield _error_row(bt_id, exc)


def trade_ledger(signals: DataFrame, specs: DataFrame, univ: DataFrame) -> DataFrame:
    """Ledger rows (bt_id, seq, date, ticker, action, price, shares, cash_after,
    position_after, error) for BUY and SELL signals; HOLD rows never reach Python.

    Orders are hash-partitioned by backtest and sorted within partitions by
    (bt_id, date, ticker_rank); the grouping needs only bt_id order, so this
    sort is kept and each backtest's orders stream to Python in settlement
    order.  A backtest holding most of all orders therefore needs one task's
    time but not its memory.
    """
    orders = (signals.filter(F.col("action").isin("BUY", "SELL"))
              .join(specs.select("bt_id", "portfolio_id", "initial_cash", "position_cap"), "bt_id")
              .join(univ.select("portfolio_id", "ticker", "ticker_rank"), ["portfolio_id", "ticker"])
              .select("bt_id", "date", "ticker", "ticker_rank", "action", "close", "quantity",
                      "initial_cash", "position_cap"))
    # at full width: settling takes far longer than the size of the orders suggests
    ordered = orders.repartition(shuffle_width(orders), "bt_id").sortWithinPartitions("bt_id", "date", "ticker_rank")
    return ordered.groupBy("bt_id").applyInPandas(_settle_stream, LEDGER_SCHEMA)


def failures(ledger: DataFrame) -> DataFrame:
    """``bt_id`` of the backtests that could not be settled."""
    return ledger.filter(F.col("error").isNotNull()).select("bt_id").distinct()


def ledger_ok(ledger: DataFrame) -> DataFrame:
    """Rows of backtests that settled without error."""
    return ledger.join(failures(ledger), "bt_id", "left_anti")
