"""Streaming jobs over deliveries split into files: result equals the batch rule, restarts add nothing."""

import datetime as dt
import math
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tidemark.operators import bars as BARS
from tidemark.operators.signals import ticker_crossover_signals
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming.bars import BarStore, run_bar_stream
from tidemark.streaming.metrics import MetricStore, run_metric_stream


def _write(folder, name, rows, schema):
    table = pa.Table.from_pylist(rows, schema=schema)
    pq.write_table(table, os.path.join(folder, name))


BAR_SCHEMA = pa.schema([("ticker", pa.string()), ("date", pa.date32()), ("open", pa.float64()),
                        ("high", pa.float64()), ("low", pa.float64()), ("close", pa.float64()),
                        ("volume", pa.float64()), ("feed", pa.string()), ("loaded_at", pa.timestamp("us", tz="UTC"))])


def _bar(t, day, close, loaded, feed="vendor_api"):
    return dict(ticker=t, date=dt.date(2024, 1, 1) + dt.timedelta(days=day), open=close, high=close + 1,
                low=close - 1, close=close, volume=100.0, feed=feed,
                loaded_at=dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, hours=loaded))


def _deliveries():
    """Made-up bars: a zig-zag ticker, dirty symbols, repeats, bad rows and a late correction."""
    first = [_bar("AAA", d, 10 + (d % 9) * 2.0, 20) for d in range(0, 45)]
    first += [_bar(" bbb ", d, 50.0 - d * 0.5, 20) for d in range(0, 45)]
    first.append(_bar("AAA", 3, 10 + 6.0, 20))  # exact repeat
    second = [_bar("AAA", d, 10 + (d % 9) * 2.0, 20) for d in range(45, 70)]
    second += [dict(_bar("CCC", 5, 5.0, 1), close=float("nan")), dict(_bar("", 5, 5.0, 1)),
               dict(_bar("DDD", 5, -1.0, 1)), dict(_bar("EEE", 5, 5.0, 1), date=None)]
    late = [_bar("AAA", d, 40.0, 24 * 60) for d in range(30, 36)]  # corrections two months later
    late.append(_bar("bbb", 10, 99.0, 24 * 90))
    return [first, second, late]


def test_bar_stream_equals_batch_ingest_and_survives_restart(spark):
    src = tempfile.mkdtemp(prefix="bars-src-")
    store = BarStore(tempfile.mkdtemp(prefix="bars-store-"))
    deliveries = _deliveries()
    for i, rows in enumerate(deliveries[:2]):
        _write(src, f"part-{i}.parquet", rows, BAR_SCHEMA)
    run_bar_stream(spark, src, store, with_signals=True)
    before = store.read_signals(spark).collect()

    _write(src, "part-2.parquet", deliveries[2], BAR_SCHEMA)
    run_bar_stream(spark, src, store, with_signals=True)
    run_bar_stream(spark, src, store, with_signals=True)  # a restart with nothing new changes nothing

    raw = spark.read.schema(SCHEMAS["bars"]).parquet(src)
    expected = BARS.clean_bars(raw)
    got = store.read_clean(spark)
    assert got.count() == expected.count() == got.select("ticker", "date").distinct().count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.filter("ticker = 'AAA' and date = '2024-01-31'").first()["close"] == 40.0

    classified = BARS.classify_bars(raw)
    rejects = BARS.rejects_from_classified(classified)
    quarantine = store.read_quarantine(spark)
    assert quarantine.exceptAll(rejects).count() == 0 and rejects.exceptAll(quarantine).count() == 0
    assert {r["reason"] for r in quarantine.collect()} == {
        "superseded", "missing_field", "missing_ticker", "non_positive_close", "missing_date"}

    want = ticker_crossover_signals(expected)
    signals = store.read_signals(spark)
    assert signals.exceptAll(want).count() == 0 and want.exceptAll(signals).count() == 0
    assert {(r["ticker"], r["date"]) for r in before} != {(r["ticker"], r["date"]) for r in signals.collect()}


METRIC_SCHEMA = pa.schema([("run_id", pa.string()), ("key", pa.string()), ("step", pa.int64()),
                           ("value", pa.float64()), ("logged_at", pa.timestamp("us", tz="UTC"))])


def _metric_rows():
    """Made-up metric records: out-of-order steps, exact repeats, NaN values and revised steps."""
    t0 = dt.datetime(2026, 3, 1, 10, 50, tzinfo=dt.timezone.utc)
    rows = []
    for step in range(12):
        rows.append(dict(run_id="r1", key="val_loss", step=step, value=1.0 / (step + 1),
                         logged_at=t0 + dt.timedelta(minutes=7 * step)))
    rows.append(dict(rows[3]))  # exact repeat
    rows.append(dict(run_id="r1", key="val_loss", step=11, value=float("nan"),
                     logged_at=t0 + dt.timedelta(minutes=7 * 11, seconds=30)))  # revised to NaN
    rows.append(dict(run_id="r2", key="acc", step=0, value=float("nan"), logged_at=t0))
    rows.append(dict(run_id="r2", key="acc", step=1, value=0.5, logged_at=t0 + dt.timedelta(hours=3)))
    return rows


def test_metric_streams_equal_direct_rules(spark):
    rows = _metric_rows()
    src = tempfile.mkdtemp(prefix="metrics-src-")
    for i, part in enumerate([rows[10:], rows[:6], rows[6:10]]):  # late rows first
        _write(src, f"part-{i}.parquet", part, METRIC_SCHEMA)
    store = MetricStore(tempfile.mkdtemp(prefix="metrics-store-"))
    for view in ("latest", "windows", "latest"):
        run_metric_stream(spark, src, store, view)

    latest = {(r["run_id"], r["key"]): (r["step"], r["value"]) for r in store.read_latest(spark).collect()}
    assert latest == {("r1", "val_loss"): (10, 1.0 / 11), ("r2", "acc"): (1, 0.5)}

    frame = pd.DataFrame(rows).drop_duplicates()
    frame["window_start"] = frame["logged_at"].dt.floor("h").dt.tz_localize(None)
    want = {}
    for (run, key, ws), g in frame.groupby(["run_id", "key", "window_start"]):
        vals = g["value"].dropna()
        want[(run, key, ws.to_pydatetime())] = (len(g), None if vals.empty else vals.mean(), g["step"].max())
    got = {(r["run_id"], r["key"], r["window_start"]): (r["rows"], r["avg_value"], r["max_step"])
           for r in store.read_windows(spark).collect()}
    assert got.keys() == want.keys()
    for k, (n, avg, mx) in want.items():
        assert got[k][0] == n and got[k][2] == mx
        assert (got[k][1] is None and avg is None) or math.isclose(got[k][1], avg)


def test_a_backlog_is_one_batch_with_one_file_for_each_day(spark):
    """Made-up records of 20 days in 3 files; writing a file for each task and day would give many more."""
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [dict(run_id=f"r{i % 7}", key="loss", step=i, value=1.0, logged_at=t0 + dt.timedelta(hours=i)) for i in range(480)]
    src, store = tempfile.mkdtemp(prefix="metrics-src-"), MetricStore(tempfile.mkdtemp(prefix="metrics-store-"))
    for i in range(3):
        _write(src, f"part-{i}.parquet", rows[i::3], METRIC_SCHEMA)
    run_metric_stream(spark, src, store, "windows", max_files_per_trigger=None)
    assert [n for n in os.listdir(store.rows) if n.startswith("batch_id=")] == ["batch_id=0"]
    for table in (f"{store.rows}/batch_id=0", store.windows):
        files = [f for _, _, names in os.walk(table) for f in names if f.endswith(".parquet")]
        assert len(files) == 20
    assert store.read_windows(spark).count() == 480
