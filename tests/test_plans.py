"""Plan shapes the jobs rely on at scale: Python only where it is the point,
no window without partition keys, pruned scans and pushed filters."""

from __future__ import annotations

import re

from tidemark.operators import catalog as CAT
from tidemark.operators import ledger as L
from tidemark.operators import signals as S
from tidemark.operators import valuation as V
from tidemark.plans import market

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> list[str]:
    # a window node prints as: Window [functions], [partition keys], [order keys]
    return [line for line in plan.splitlines() if re.search(r"Window \[.*\], \[\], \[", line)]


def _parts(spark, source):
    m = market.market(spark, source)
    specs = CAT.request_specs(market.resolved_strategy_params(spark, source))
    return m, specs


def test_signals_and_valuation_stay_in_the_jvm(spark, sf0001):
    m, specs = _parts(spark, sf0001)
    sig = S.backtest_signals(specs, m.univ, m.clean)
    plan = _plan(sig)
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not _unpartitioned_windows(plan)
    bh = V.buy_and_hold_trades(specs.select("portfolio_id", "initial_cash").distinct(), m.univ, m.calendar, m.clean)
    plan = _plan(bh)
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not _unpartitioned_windows(plan)


def test_ledger_is_the_only_python_stage_and_sees_orders_only(spark, sf0001):
    m, specs = _parts(spark, sf0001)
    sig = S.backtest_signals(specs, m.univ, m.clean)
    plan = _plan(L.trade_ledger(sig, specs, m.univ))
    assert [n for n in PYTHON_NODES if n in plan] == ["FlatMapGroupsInPandas"]
    below = plan[plan.index("FlatMapGroupsInPandas"):]
    # HOLD labels are filtered out before rows reach Python
    assert re.search(r"action#\d+ IN \(BUY,SELL\)|action#\d+ = BUY|BUY,SELL", below)


def test_indicator_scan_reads_only_the_columns_it_uses(spark, sf0001):
    plan = _plan(market.technical_indicators(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas
    for schema in schemas:
        assert "volume" not in schema and "loaded_at" not in schema and "feed" not in schema


def test_lookback_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(market.lookback_window_bars(spark, sf0001))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("date" in p for p in pushed)


def test_signal_fan_out_streams_the_bars(spark, sf001):
    """The (parameter set, ticker) table is the build side of the first join
    above the bars' ticker partitioning, so the bars stream through in their
    own partitions and the fan-out happens there."""
    m, specs = _parts(spark, sf001)
    lines = _plan(S.signal_rows(specs, m.univ, m.clean)).splitlines()
    part = next(i for i, l in enumerate(lines) if "REPARTITION_BY_NUM" in l and "ticker#" in l)
    join = next(lines[j] for j in range(part - 1, -1, -1) if "HashJoin" in lines[j])
    assert "Inner" in join and "BuildRight" in join, join
    assert any("Window [" in l for l in lines[:part]), "indicator windows sit above the ticker partitioning"


def test_lookback_window_reads_only_its_years(spark, sf001):
    window = market.lookback_window_bars(spark, sf001, "2023-06-01", 100)
    plan = _plan(window)
    filters = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "year" in filters and "2023" in filters and "part" in filters
    dates = [r[0] for r in window.select("date").distinct().collect()]
    assert dates and min(dates).isoformat() >= "2023-02-21" and max(dates).isoformat() < "2023-06-01"
