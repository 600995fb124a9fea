"""Rolling indicators over each ticker's own clean bars (row frames, not days).

Spark averages partial frames, so every rolling value is guarded by the row
count of its frame and stays null until the window is full.  All frames of
one call share a single sort by (ticker, date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.functions.numeric import safe_div


def by_ticker():
    return Window.partitionBy("ticker").orderBy("date")


def _last(n: int):
    return by_ticker().rowsBetween(1 - n, Window.currentRow)


def _previous(n: int):
    return by_ticker().rowsBetween(-n, -1)


def sma(n: int, col: str = "close") -> Column:
    """Mean of the last n values including this row; null until n rows exist."""
    w = _last(n)
    return F.when(F.count(col).over(w) == n, F.avg(col).over(w))


def std_samp(n: int, col: str = "close") -> Column:
    """Sample standard deviation of the last n values; null until n rows exist."""
    w = _last(n)
    return F.when(F.count(col).over(w) == n, F.stddev_samp(col).over(w))


def channel_high(n: int) -> Column:
    """Highest high of the n rows before this one; null until n earlier rows."""
    w = _previous(n)
    return F.when(F.count("high").over(w) == n, F.max("high").over(w))


def channel_low(n: int) -> Column:
    w = _previous(n)
    return F.when(F.count("low").over(w) == n, F.min("low").over(w))


def lagged_close(n: int) -> Column:
    return F.lag("close", n).over(by_ticker())


def momentum(n: int) -> Column:
    """close / close n rows earlier - 1 (null without such a row)."""
    return safe_div(F.col("close"), lagged_close(n)) - F.lit(1.0)


def technical_indicators(clean: DataFrame) -> DataFrame:
    """Fixed 20/30-row indicator set per clean bar."""
    base = clean.select("ticker", "date", "close", "high", "low")
    out = base.select(
        "ticker", "date", "close",
        sma(20).alias("sma_20"), sma(30).alias("sma_30"), std_samp(20).alias("std_20"),
        channel_high(20).alias("channel_high_20"), channel_low(20).alias("channel_low_20"),
        momentum(20).alias("momentum_20"),
    )
    z = F.when(F.col("std_20").isNotNull() & (F.col("std_20") != 0),
               (F.col("close") - F.col("sma_20")) / F.col("std_20"))
    return out.select("ticker", "date", "close", "sma_20", "sma_30", "std_20",
                      z.alias("zscore_20"), "channel_high_20", "channel_low_20", "momentum_20")


def last_rows(keys: list[str], n: Column):
    """Frame of the last n rows up to this one, where n (at most 100) is a column that is constant per key.

    Row numbers ``pos``, times 1000 / n, lie at least 10 apart, and n of them fit into
    a range of 995. So one frame serves every length, and each row sums only its own.
    """
    return Window.partitionBy(*keys).orderBy(F.col("pos") * 1000.0 / n).rangeBetween(-995, 0)


def rows_before(keys: list[str], n: Column):
    """Frame of the n rows before this one; see :func:`last_rows`."""
    return Window.partitionBy(*keys).orderBy(F.col("pos") * 1000.0 / n).rangeBetween(-1005, -5)


def row_back(keys: list[str], n: Column):
    """Frame of the single row n rows before this one; see :func:`last_rows`."""
    return Window.partitionBy(*keys).orderBy(F.col("pos") * 1000.0 / n).rangeBetween(-1005, -995)
