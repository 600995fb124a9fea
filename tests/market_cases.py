"""Small hand-built price tables for the backtest tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from tidemark.sources.tables import SCHEMAS


def day(i: int) -> dt.date:
    return dt.date(2024, 7, 1) + dt.timedelta(days=i)


def bars_frame(spark, closes: dict[str, list], start: int = 0):
    """Clean bars with open = high = low = close for each ticker's list of closes."""
    rows = []
    for ticker, values in closes.items():
        for i, c in enumerate(values):
            if c is None:
                continue
            rows.append((ticker, day(start + i), float(c), float(c), float(c), float(c), 1000.0,
                         "csv_upload", dt.datetime(2024, 8, 1)))
    return spark.createDataFrame(rows, SCHEMAS["bars"])


def portfolio_frame(spark, tickers: list[str], portfolio_id: int = 1):
    rows = [(portfolio_id, "p", t, dt.datetime(2024, 1, 1)) for t in tickers]
    return spark.createDataFrame(rows, SCHEMAS["portfolios"])


def spec_frame(spark, strategy: str, **params):
    from tidemark.operators import catalog as CAT
    row = CAT.default_params_row(strategy)
    row.update(params)
    schema = T.StructType([
        T.StructField("bt_id", T.LongType()), T.StructField("portfolio_id", T.LongType()),
        T.StructField("strategy", T.StringType()),
        *[T.StructField(c, T.LongType() if c in CAT.WINDOW_PARAMS else T.DoubleType()) for c in CAT.PARAMS],
    ])
    values = (1, 1, strategy, *[None if row[c] is None else (int(row[c]) if c in CAT.WINDOW_PARAMS else float(row[c]))
                                for c in CAT.PARAMS])
    return spark.createDataFrame([values], schema)
