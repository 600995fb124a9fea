"""The strategy catalog and the resolution of request parameters against it.

Catalog defaults and bounds (inclusive) per strategy; ``None`` means the
strategy does not use the parameter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRATEGIES = ["ma_crossover", "momentum", "mean_reversion", "breakout"]

# Catalog: parameter -> (default, low, high) per strategy; windows are row counts.
CATALOG: dict[str, dict[str, tuple]] = {
    "ma_crossover": {
        "short_window": (20, 1, 50),
        "long_window": (30, 2, 100),
        "order_size": (10000.0, None, None),
    },
    "momentum": {
        "lookback": (20, 5, 100),
        "threshold": (0.05, None, None),
        "order_size": (1000.0, None, None),
    },
    "mean_reversion": {
        "lookback": (20, 5, 100),
        "threshold": (2.0, None, None),
        "order_size": (1000.0, None, None),
    },
    "breakout": {
        "lookback": (20, 5, 100),
        "order_size": (1000.0, None, None),
    },
}
COMMON = {"position_cap": 0.5, "initial_cash": 10000.0}
PARAMS = ["short_window", "long_window", "lookback", "threshold", "order_size", "position_cap", "initial_cash"]
WINDOW_PARAMS = ["short_window", "long_window", "lookback"]
SPEC_COLUMNS = ["bt_id", "portfolio_id", "strategy", *PARAMS]


def _param(strategy: Column, name: str, given: Column) -> Column:
    """Resolved value of one parameter: the given value or the default, null if unused."""
    expr = None
    for strat, params in CATALOG.items():
        if name in params:
            default = params[name][0]
            value = F.coalesce(given, F.lit(default))
            expr = (F.when(strategy == strat, value) if expr is None
                    else expr.when(strategy == strat, value))
    if expr is None:
        return F.lit(None)
    return expr


def _window_ok(strategy: Column, name: str, value: Column) -> Column:
    ok = F.lit(True)
    for strat, params in CATALOG.items():
        if name in params and params[name][1] is not None:
            _, lo, hi = params[name]
            ok = ok & (~(strategy == strat) | value.between(lo, hi))
    return ok


def finite_positive(name: str) -> Column:
    """NaN counts as greater than every number, so it fails the upper bound."""
    return (F.col(name) > 0) & (F.col(name) < float("inf"))


def resolve_params(requests: DataFrame) -> DataFrame:
    """Normalize the strategy name, fill defaults, check bounds and set ``status``."""
    strategy = F.lower(F.regexp_replace(F.col("strategy"), r"^\s+|\s+$", ""))
    df = requests.withColumn("strategy", strategy)
    known = F.coalesce(F.col("strategy").isin(STRATEGIES), F.lit(False))
    cols = {}
    for name in ["short_window", "long_window", "lookback", "threshold", "order_size"]:
        cols[name] = F.when(known, _param(F.col("strategy"), name, F.col(name)))
    for name, default in COMMON.items():
        cols[name] = F.when(known, F.coalesce(F.col(name), F.lit(default)))
    resolved = df.withColumns(cols)
    valid = F.lit(True)
    for name in WINDOW_PARAMS:
        valid = valid & F.coalesce(_window_ok(F.col("strategy"), name, F.col(name)), F.lit(True))
    valid = (valid
             & F.coalesce(finite_positive("threshold"), F.lit(True))
             & finite_positive("order_size") & finite_positive("initial_cash")
             & (F.col("position_cap") > 0) & (F.col("position_cap") <= 1))
    status = (F.when(~known, "unknown_strategy")
              .when(~F.coalesce(valid, F.lit(False)), "invalid_parameters")
              .otherwise("ok"))
    return resolved.select(
        "request_id", "portfolio_id", "strategy", status.alias("status"),
        *[F.col(c).cast("bigint").alias(c) for c in WINDOW_PARAMS],
        *[F.col(c).cast("double").alias(c) for c in ["threshold", "order_size", "position_cap", "initial_cash"]],
    )


def request_specs(resolved: DataFrame) -> DataFrame:
    """Runnable requests as backtest specs keyed by ``bt_id`` (= request_id)."""
    return (resolved.filter(F.col("status") == "ok")
            .select(F.col("request_id").alias("bt_id"), "portfolio_id", "strategy", *PARAMS))


def default_params_row(strategy: str, initial_cash: float = 10000.0) -> dict:
    """Catalog defaults of one strategy, unused parameters as None."""
    row = {p: None for p in PARAMS}
    for name, (default, _, _) in CATALOG[strategy].items():
        row[name] = default
    row["position_cap"] = COMMON["position_cap"]
    row["initial_cash"] = initial_cash
    return row
