"""User strategy code and detectors: failures are isolated as error rows."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tidemark.operators import custom as C


def _bars(spark, tickers, days=40):
    start = dt.date(2024, 1, 1)
    rows = [(t, start + dt.timedelta(days=i), 10.0 + i, 11.0 + i, 9.0 + i, 10.0 + (i % 7), 1000.0)
            for t in tickers for i in range(days)]
    return spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, "
                                       "close double, volume double")


def _legs(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, strategy string, short_window bigint, long_window bigint, "
                                       "lookback bigint, threshold double, order_size double, ticker string")


def test_failing_strategy_is_one_error_row_per_group(spark):
    def broken(bars, p):
        raise RuntimeError("made-up failure for the test")

    legs = _legs(spark, [(1, "momentum", None, None, 5, 0.05, 1000.0, "AAA"),
                         (2, "broken", None, None, 5, 0.05, 1000.0, "AAA"),
                         (2, "broken", None, None, 5, 0.05, 1000.0, "BBB"),
                         (3, "nobody", None, None, 5, 0.05, 1000.0, "AAA")])
    out = C.run_strategies(legs, _bars(spark, ["AAA", "BBB"]), {"momentum": C.momentum_code, "broken": broken})
    errors = {(r["request_id"], r["ticker"]): r["error"] for r in out.filter("error is not null").collect()}
    assert set(errors) == {(2, "AAA"), (2, "BBB"), (3, "AAA")}
    assert "made-up failure" in errors[(2, "AAA")] and "no code registered" in errors[(3, "AAA")]
    assert out.filter("request_id = 1 and error is null").count() > 0


def test_crossover_code_emits_only_on_a_change(spark):
    legs = _legs(spark, [(1, "ma_crossover", 3, 5, None, None, 10000.0, "AAA")])
    out = C.run_strategies(legs, _bars(spark, ["AAA"]), C.USER_STRATEGIES).orderBy("date").collect()
    actions = [r["action"] for r in out]
    assert actions and all(a != b for a, b in zip(actions, actions[1:]))
    assert all((r["quantity"] == 10000.0) == (r["action"] == "BUY") for r in out)


def test_detector_failure_does_not_stop_the_job(spark):
    images = spark.createDataFrame([("a.png", 10, 20), ("b.png", None, None), ("c.png", 5, 5)],
                                   "path string, height int, width int")
    out = C.run_detector(images, C.center_prior_detector, ["path", "height", "width"])
    rows = {r["image_path"]: r for r in out.collect()}
    assert rows["b.png"]["error"] and rows["b.png"]["box_id"] is None
    assert rows["a.png"]["error"] is None and rows["a.png"]["class_id"] == 0
    assert out.count() == 3
