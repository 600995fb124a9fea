"""Portfolio universes, trading calendars and as-of (forward-filled) closes.

The price matrix stays long: (portfolio_id, date, ticker, close).  The as-of
close is a running ``last(ignorenulls)`` per (portfolio, ticker) over the member's
bars and the portfolio's dates together, so no pivot is ever built inside a job;
:func:`close_matrix` makes the wide view only on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.functions.symbols import normalize_symbol
from tidemark.operators.joins import fan_out, shuffle_width


def portfolio_members(portfolios: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per (portfolio_id, ticker) with has_bars, first_date, ticker_rank.

    ticker_rank orders the priced members of a portfolio by (first_date,
    ticker): the order in which orders of one day are settled.
    """
    members = (portfolios
               .select("portfolio_id", normalize_symbol(F.col("ticker")).alias("ticker"))
               .filter(F.col("ticker").isNotNull())
               .distinct())
    first = clean.groupBy("ticker").agg(F.min("date").alias("first_date"))
    joined = members.join(first, "ticker", "left").withColumn("has_bars", F.col("first_date").isNotNull())
    w = Window.partitionBy("portfolio_id", "has_bars").orderBy("first_date", "ticker")
    return joined.select(
        "portfolio_id", "ticker", "has_bars", "first_date",
        F.when(F.col("has_bars"), F.row_number().over(w)).cast("int").alias("ticker_rank"),
    )


def universe(members: DataFrame) -> DataFrame:
    """Priced members only: (portfolio_id, ticker, first_date, ticker_rank)."""
    return members.filter("has_bars").select("portfolio_id", "ticker", "first_date", "ticker_rank")


def portfolio_calendar(univ: DataFrame, clean: DataFrame) -> DataFrame:
    """Dates on which at least one universe member has a clean bar."""
    return (univ.select("portfolio_id", "ticker")
            .join(clean.select("ticker", "date"), "ticker")
            .select("portfolio_id", "date")
            .distinct())


def asof_closes(univ: DataFrame, calendar: DataFrame, clean: DataFrame) -> DataFrame:
    """Latest clean close on or before each calendar date, per universe member.

    ``filled`` is true where the member has no bar on that exact date. Days and bars
    of a member meet in one shuffle, at full width, where each day takes the last bar
    so far.
    """
    pairs = univ.select("portfolio_id", "ticker")
    days = calendar.join(pairs, "portfolio_id").select("portfolio_id", "ticker", "date", F.lit(None).cast("double").alias("_close"))
    bars = fan_out(clean.select("ticker", "date", F.col("close").alias("_close")), pairs, "ticker")
    rows = days.unionByName(bars).repartition(shuffle_width(clean), "portfolio_id", "ticker")
    bar = F.when(F.col("_close").isNotNull(), F.struct("date", "_close"))
    # the frame holds all rows of the day, so its bar counts wherever it was sorted
    so_far = Window.partitionBy("portfolio_id", "ticker").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_bar", F.last(bar, ignorenulls=True).over(so_far)).where("_close is null")
            .select("portfolio_id", "date", "ticker", F.col("_bar._close").alias("close"),
                    (~F.col("_bar.date").eqNullSafe(F.col("date"))).alias("filled")))


def close_matrix(asof: DataFrame) -> DataFrame:
    """Wide view: one row per (portfolio_id, date) with a ticker -> close map.

    A row holds one entry per universe member, so its size is bounded by the
    portfolio, never by the length of the price history.
    """
    entries = F.filter(F.array_sort(F.collect_list(F.struct("ticker", "close"))),
                       lambda e: e["close"].isNotNull())
    return (asof.groupBy("portfolio_id", "date")
            .agg(F.map_from_entries(entries).alias("closes")))
