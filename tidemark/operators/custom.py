"""User-supplied code as Spark stages: strategy functions and detectors.

A strategy is plain pandas code from one ticker's bars to its signals,
``fn(bars, params) -> DataFrame(date, action, quantity)``.  It runs through
``groupBy(...).applyInPandas`` with one group per (parameter set, ticker), so
a group holds one ticker's own history and never more.  A strategy that
raises (or returns a malformed frame) becomes one error row for that group
while every other group goes on.

A detector is ``fn(image: dict) -> list of boxes``; it runs through
``mapInPandas`` on Arrow batches of image rows, and an image it cannot handle
becomes an error row instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRATEGY_KEY = ["strategy", "short_window", "long_window", "lookback", "threshold", "order_size"]

SIGNAL_OUT = ("strategy string, short_window bigint, long_window bigint, lookback bigint, threshold double, "
              "order_size double, ticker string, date date, action string, quantity double, error string")

StrategyFn = Callable[[pd.DataFrame, dict], pd.DataFrame]


def _signals_of_group(strategies: dict[str, StrategyFn]):
    def run(key: tuple, bars: pd.DataFrame) -> pd.DataFrame:
        params = dict(zip(STRATEGY_KEY + ["ticker"], key))
        head = {k: params[k] for k in STRATEGY_KEY + ["ticker"]}
        try:
            fn = strategies.get(params["strategy"])
            if fn is None:
                raise KeyError(f"no code registered for strategy {params['strategy']!r}")
            ordered = bars.sort_values("date", kind="stable").reset_index(drop=True)
            out = fn(ordered[["date", "open", "high", "low", "close", "volume"]], params)
            out = pd.DataFrame({"date": out["date"], "action": out["action"].astype("string"),
                                "quantity": out["quantity"].astype("float64")})
            for k, v in head.items():
                out[k] = v
            out["error"] = None
            return out
        except Exception as exc:  # the failing group becomes an error row
            row = {**head, "date": None, "action": None, "quantity": np.nan,
                   "error": f"{type(exc).__name__}: {exc}"}
            return pd.DataFrame([row])

    return run


def run_strategies(legs: DataFrame, clean: DataFrame, strategies: dict[str, StrategyFn]) -> DataFrame:
    """Signals of user strategies for every (request, ticker) leg.

    ``legs`` holds request_id, the strategy key columns and ticker.  Each
    distinct (strategy key, ticker) runs once, however many requests share it.
    Output: request_id, ticker, date, action, quantity, error.
    """
    needs = legs.select(*STRATEGY_KEY, "ticker").distinct()
    bars = clean.select("ticker", "date", "open", "high", "low", "close", "volume")
    grouped = needs.join(bars, "ticker")
    sig = (grouped.groupBy(*STRATEGY_KEY, "ticker")
           .applyInPandas(_signals_of_group(strategies), SIGNAL_OUT))
    cond = [legs[k].eqNullSafe(sig[k]) for k in STRATEGY_KEY] + [legs["ticker"] == sig["ticker"]]
    return legs.join(sig, cond).select(legs["request_id"], legs["strategy"], legs["ticker"], sig["date"],
                                       sig["action"], sig["quantity"], sig["error"])


# ---------------------------------------------------------------- strategies written as user code

def ma_crossover_code(bars: pd.DataFrame, p: dict) -> pd.DataFrame:
    """Buy when the short mean rises above the long mean, sell when below, only on a change.

    Means closer than a relative 1e-12 count as equal, so rounding noise on a
    flat series does not fire a signal; a tie keeps the previous side.
    """
    s = bars["close"].rolling(int(p["short_window"])).mean()
    l = bars["close"].rolling(int(p["long_window"])).mean()
    tie = (s - l).abs() <= 1e-12 * np.maximum(s.abs(), l.abs())
    side = pd.Series(np.where(s > l, "BUY", "SELL"), index=bars.index).where(s.notna() & l.notna() & ~tie)
    sided = pd.DataFrame({"date": bars["date"], "action": side}).dropna(subset=["action"])
    out = sided[sided["action"] != sided["action"].shift(1)].copy()
    out["quantity"] = np.where(out["action"] == "BUY", p["order_size"], 0.0)
    return out


def momentum_code(bars: pd.DataFrame, p: dict) -> pd.DataFrame:
    """Buy above +threshold lookback return, sell below -threshold, on every such day."""
    ret = bars["close"] / bars["close"].shift(int(p["lookback"])) - 1
    action = np.where(ret > p["threshold"], "BUY", np.where(ret < -p["threshold"], "SELL", None))
    out = pd.DataFrame({"date": bars["date"], "action": action})
    out = out[out["action"].notna()]
    out["quantity"] = np.where(out["action"] == "BUY", p["order_size"], 0.0)
    return out


def volume_surge_code(bars: pd.DataFrame, p: dict) -> pd.DataFrame:
    """Follow the close on days of unusual volume.

    A day is unusual if its volume is over twice the median of the ``lookback``
    days before; it buys if the close rose that day and sells if it fell.
    """
    usual = bars["volume"].rolling(int(p["lookback"] or 20)).median().shift(1)
    days = bars.assign(move=np.sign(bars["close"].diff()))[bars["volume"] > 2 * usual]
    days = days[days["move"] != 0].dropna(subset=["move"])
    buys = days["move"] > 0
    return pd.DataFrame({"date": days["date"], "action": buys.map({True: "BUY", False: "SELL"}),
                         "quantity": buys * float(p["order_size"] or 1.0)})


USER_STRATEGIES: dict[str, StrategyFn] = {
    "ma_crossover": ma_crossover_code,
    "momentum": momentum_code,
    "volume_surge": volume_surge_code,
}

# ---------------------------------------------------------------- detectors

DETECTION_OUT = ("image_path string, box_id int, class_id int, x_center double, y_center double, "
                 "box_w double, box_h double, confidence double, error string")

DetectorFn = Callable[[dict], list]


def run_detector(images: DataFrame, detector: DetectorFn, columns: list[str]) -> DataFrame:
    """One row per predicted box of every image; an image the detector fails on gives an error row.

    ``images`` must hold ``path`` and the ``columns`` the detector reads.
    Boxes are (class_id, x_center, y_center, box_w, box_h, confidence).
    """

    def run(batches):
        for frame in batches:
            rows = []
            for rec in frame.to_dict("records"):
                try:
                    boxes = list(detector(rec))
                    for i, b in enumerate(boxes):
                        cls, xc, yc, w, h, conf = b
                        rows.append((rec["path"], i, int(cls), float(xc), float(yc), float(w), float(h),
                                     float(conf), None))
                except Exception as exc:  # a bad image becomes an error row
                    rows.append((rec["path"], None, None, None, None, None, None, None,
                                 f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=["image_path", "box_id", "class_id", "x_center", "y_center",
                                              "box_w", "box_h", "confidence", "error"]).astype(
                {"box_id": "Int32", "class_id": "Int32"})

    return images.select("path", *[c for c in columns if c != "path"]).mapInPandas(run, DETECTION_OUT)


def center_prior_detector(image: dict) -> list:
    """Baseline detector: one class-0 box over the central half of a decodable image.

    Its confidence grows with the image's area, so ranking by confidence is
    not constant; an image without a decoded size cannot be scored and raises.
    """
    h, w = image.get("height"), image.get("width")
    if h is None or w is None or pd.isna(h) or pd.isna(w) or h <= 0 or w <= 0:
        raise ValueError("image has no decoded size")
    conf = float(1.0 - 1.0 / (1.0 + np.log1p(float(h) * float(w))))
    return [(0, 0.5, 0.5, 0.5, 0.5, conf)]
