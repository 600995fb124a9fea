"""Hand-worked backtests: shared cash, the cap rule, ties, and buy-and-hold."""

from market_cases import bars_frame, day, portfolio_frame, spec_frame
from pyspark.sql import functions as F

from tidemark.functions.symbols import normalize_symbol
from tidemark.operators import backtest as B
from tidemark.operators import bars as BARS
from tidemark.operators import ledger as L
from tidemark.operators import universe as U
from tidemark.operators.ledger import settle_orders

AAPL = [104, 105, 106, 107, 109, 111, 112, 114, 115, 116, 117, 119, 120, 122, 124]
MSFT = [208, 210, 211, 213, 215, 217, 218, 220, 221, 223, 225, 227, 229, 231, 234]


def _run(spark, closes, spec):
    clean = BARS.clean_bars(bars_frame(spark, closes))
    market = B.Market.build(clean, portfolio_frame(spark, list(closes)))
    return B.run(market, spec)


def test_shared_cash_crossover(spark):
    closes = {"A": [10, 11, 12, 13, 9, 8, 14], "B": [30, 29, 28, 33, 34, 32, 40]}
    bt = _run(spark, closes, spec_frame(spark, "ma_crossover", short_window=2, long_window=3))
    ledger = [(r.date, r.ticker, r.action, r.price, r.shares, r.cash_after)
              for r in bt.ledger.orderBy("seq").collect()]
    assert ledger == [
        (day(2), "A", "BUY", 12.0, 416, 5008.0),
        (day(2), "B", "SELL (FAILED)", 28.0, 0, 5008.0),
        (day(3), "B", "BUY", 33.0, 75, 2533.0),
        (day(4), "A", "SELL", 9.0, 416, 6277.0),
        (day(6), "A", "BUY", 14.0, 224, 3141.0),
    ]
    values = [round(r.portfolio_value) for r in bt.curve.orderBy("date").collect()]
    assert values == [10000, 10000, 10000, 10416, 8827, 8677, 9277]
    s = B.strategy_summary(bt).first()
    assert (s.total_return, s.annualized_return, s.max_drawdown, s.sharpe_ratio) == (-7.23, -93.29, -16.7, -2.22)


def test_no_signal_and_buy_and_hold(spark):
    bt = _run(spark, {"AAPL": AAPL, "MSFT": MSFT}, spec_frame(spark, "ma_crossover"))
    s = B.strategy_summary(bt).first()
    assert (s.total_return, s.annualized_return, s.max_drawdown, s.sharpe_ratio) == (0.0, 0.0, 0.0, 0.0)
    trades = [(r.ticker, r.shares, r.cash_after) for r in bt.bench_trades.orderBy("ticker_rank").collect()]
    assert trades == [("AAPL", 48, 5008.0), ("MSFT", 24, 16.0)]
    last = bt.bench_curve.orderBy("date").collect()[-1]
    assert round(last.portfolio_value, 6) == 11584.0
    b = B.benchmark_summary(bt).first()
    assert (b.total_return, b.annualized_return, b.max_drawdown, b.sharpe_ratio) == (15.84, 1082.56, 0.0, 59.02)
    comp = B.comparison(bt).first()
    assert comp.outperformance == -15.84 and comp.beats_benchmark is False and comp.trades == 0


def test_constant_price_never_signals(spark):
    closes = {"C": [0.1] * 40}
    bt = _run(spark, closes, spec_frame(spark, "ma_crossover"))
    assert bt.signals.count() == 0
    assert {r.portfolio_value for r in bt.curve.collect()} == {10000.0}


def test_floor_division_of_budget():
    import pandas as pd
    rows = pd.DataFrame({"bt_id": [1], "ticker": ["X"], "action": ["BUY"], "close": [0.1],
                         "quantity": [5000.0], "initial_cash": [10000.0], "position_cap": [1.0],
                         "date": [day(0)]})
    out = settle_orders(rows)
    assert out["shares"].tolist() == [49999]


def test_late_ticker_adds_nothing_before_its_first_bar(spark):
    closes = {"AAA": [None] * 5 + [50] * 10, "ZZZ": [20] * 15}
    bt = _run(spark, closes, spec_frame(spark, "ma_crossover"))
    trades = bt.bench_trades.collect()
    assert [r.ticker for r in trades] == ["ZZZ"]
    # ZZZ first, AAA unpriced on day one but still counted in N
    assert trades[0].shares == 250
    values = {r.portfolio_value for r in bt.bench_curve.collect()}
    assert values == {10000.0}


def test_tables_are_computed_only_where_they_are_used(spark):
    bt = _run(spark, {"AAPL": AAPL, "MSFT": MSFT}, spec_frame(spark, "ma_crossover"))
    assert bt.bench_curve.count() == 15
    assert not {"signals", "ledger", "curve"} & vars(bt).keys(), "a benchmark settles no orders"
    bt = _run(spark, {"AAPL": AAPL, "MSFT": MSFT}, spec_frame(spark, "ma_crossover", short_window=2, long_window=3))
    assert bt.ledger.count() > 0
    assert "asof" not in vars(bt.market), "a ledger needs no closes between the orders"


def test_closes_and_orders_are_spread_at_full_width(spark):
    bt = _run(spark, {"A": [10, 11, None, 13], "B": [None, 29, 28, 33]}, spec_frame(spark, "ma_crossover", short_window=1, long_window=2))
    closes = U.asof_closes(bt.market.univ, bt.market.calendar, bt.market.clean)
    got = {(r.ticker, r.date): (r.close, r.filled) for r in closes.collect()}
    assert got == {("A", day(0)): (10.0, False), ("A", day(1)): (11.0, False), ("A", day(2)): (11.0, True), ("A", day(3)): (13.0, False),
                   ("B", day(0)): (None, True), ("B", day(1)): (29.0, False), ("B", day(2)): (28.0, False), ("B", day(3)): (33.0, False)}
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert closes.rdd.getNumPartitions() == width
    ledger = L.trade_ledger(bt.signals, bt.specs, bt.market.univ)
    assert "RepartitionByExpression [bt_id" in (plan := ledger._jdf.queryExecution().analyzed().toString()) and f"], {width}" in plan


def test_symbols_lose_every_kind_of_white_space_around_them(spark):
    symbols = spark.createDataFrame([(" \t\n\x0b\f\rbrk.b \r\n",), ("a b",), (" \t",), (None,)], "s string")
    assert [r[0] for r in symbols.select(normalize_symbol(F.col("s"))).collect()] == ["BRK-B", "A B", None, None]


def test_benchmark_closes_meet_their_purchases_without_a_shuffle(spark):
    """Made-up prices: one member is too dear to buy, so its part stays in cash."""
    m = B.Market.build(bars_frame(spark, {"AAA": [10, 12], "BBB": [90_000, 90_000]}), portfolio_frame(spark, ["AAA", "BBB"]))
    bt = B.run(m, spec_frame(spark, "momentum"))
    cash = bt.specs.first().initial_cash
    shares = cash / 2 // 10
    assert [r.portfolio_value for r in bt.bench_curve.orderBy("date").collect()] == [cash, cash + 2 * shares]
    plan = bt.bench_curve._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 3, "priced portfolios, their purchases and the closes are joined once each"
