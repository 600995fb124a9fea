"""Results changed by later bars, and windows chosen on one year for the next."""

import datetime as dt
import random

from plain_backtest import plain_backtest
from tidemark.plans import hindsight, market
from tidemark.sources.tables import SCHEMAS

EARLY, LATE = dt.datetime(2024, 6, 20), dt.datetime(2024, 7, 20)


def _walk(seed, days, start=dt.date(2024, 1, 1), step=1):
    rng, close, out = random.Random(seed), 50.0, {}
    for i in range(days):
        close *= rng.uniform(0.95, 1.055)
        out[start + dt.timedelta(days=i * step)] = round(close, 2)
    return out


def _bars(closes, at=EARLY):
    return [(t, d, c, c, c, c, 9.0, "vendor_api", at) for t, own in closes.items() for d, c in own.items()]


def _folder(spark, path, bars, members, requests=()):
    spark.createDataFrame(bars, SCHEMAS["bars"]).write.parquet(f"{path}/bars.parquet")
    spark.createDataFrame([(p, "p", t, EARLY) for p, t in members], SCHEMAS["portfolios"]).write.parquet(f"{path}/portfolios.parquet")
    rows = [(i, p, "ma_crossover", *[None] * 7, EARLY) for i, p in requests]
    spark.createDataFrame(rows, SCHEMAS["backtest_requests"]).write.parquet(f"{path}/backtest_requests.parquet")
    return str(path)


def test_only_changed_bars_restate_results(spark, tmp_path):
    closes = {t: _walk(t, 120) for t in "ABCD"}
    day = sorted(closes["A"])[100]
    late = [("A", day, 500.0, 500.0, 500.0, 500.0, 9.0, "vendor_api", LATE),                     # a correction
            ("C", sorted(closes["C"])[3], *[closes["C"][sorted(closes["C"])[3]]] * 4, 9.0, "vendor_api", LATE),      # the same prices again
            *_bars({"E": _walk("E", 50)}, LATE),                                                 # a ticker first priced later
            ("B", dt.date(2024, 6, 3), 1.0, 1.0, 1.0, 1.0, 9.0, "vendor_api", LATE)]             # dated after both versions end
    members = [(1, "A"), (1, "B"), (2, "B"), (2, "C"), (3, " e "), (4, "none"), (5, "D"), (5, "E")]
    requests = [(10 * p, p) for p in range(1, 7)]
    folder = _folder(spark, tmp_path / "all", _bars(closes) + late, members, requests)
    rows = {r.request_id: r for r in hindsight.backtest_restatements(spark, folder).collect()}
    assert {i: r.changed_bars for i, r in rows.items()} == {10: 1, 20: 0, 30: 50, 50: 50}
    assert (rows[30].status_before, rows[30].status_after, rows[30].restated) == ("no_prices", "ok", True)
    assert not rows[20].restated
    end = dt.date(2024, 6, 1)
    for version, bars in (("before", _bars(closes)), ("after", _bars(closes) + late)):
        alone = _folder(spark, tmp_path / version, [b for b in bars if b[1] < end], members, requests)
        for r in market.backtest_summary(spark, alone).where("status = 'ok'").collect():
            assert (r.total_return, r.beats_benchmark) == (rows[r.request_id][f"total_return_{version}"], rows[r.request_id][f"beats_benchmark_{version}"])
    assert not any(r.restated for r in hindsight.backtest_restatements(spark, folder, cutoff="2025-01-01T00:00:00Z").collect())


def test_each_year_trades_the_windows_of_the_year_before(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(market, "GRID_SHORT", [5, 10])
    monkeypatch.setattr(market, "GRID_LONG", [20, 40])
    closes = {"A": _walk("A", 300, dt.date(2020, 1, 1), 3), "B": _walk("B", 250, dt.date(2020, 2, 1), 3), "C": _walk("C", 60, dt.date(2022, 3, 1), 3)}
    members = [(7, "A"), (7, "B"), (7, "C"), (8, "C")]
    folder = _folder(spark, tmp_path / "all", _bars(closes), members)
    rows = {(r.portfolio_id, r.year): r for r in hindsight.walk_forward_backtest(spark, folder).collect()}
    assert rows.keys() == {(7, 2021), (7, 2022)}
    for (_, year), r in rows.items():
        train = {(s, l): plain_backtest(closes, s, l, year - 1)[0] for s in (5, 10) for l in (20, 40)}
        best = min(train, key=lambda w: (-train[w], w))
        test = plain_backtest(closes, *best, year)
        assert (r.short_window, r.long_window, r.train_return, r.test_return, r.benchmark_return) == (*best, train[best], *test[:2])
        assert r.beats_benchmark == (test[0] > test[1])
    until_2021 = {t: {d: c for d, c in own.items() if d.year < 2022} for t, own in closes.items()}
    early = _folder(spark, tmp_path / "early", _bars(until_2021), members)
    assert list(map(tuple, hindsight.walk_forward_backtest(spark, early).collect())) == [tuple(rows[7, 2021])]
