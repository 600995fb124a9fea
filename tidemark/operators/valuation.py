"""Daily valuation of strategy and buy-and-hold portfolios.

A position holds from one trade to the next, so a strategy is valued over such
stretches of days; the benchmark holds its first purchases to the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.functions.numeric import floor_div
from tidemark.operators.joins import fan_out


def equity_curve(specs: DataFrame, ledger: DataFrame, calendar: DataFrame, asof: DataFrame) -> DataFrame:
    """(bt_id, date, cash, portfolio_value) for every calendar date of each backtest.

    A trade fixes a position, and the cash left, until the next one. Each such
    stretch of days is cut out of the closes, so the work follows the days on which
    something is held, not every member on every date.
    """
    by_date = Window.partitionBy("portfolio_id").orderBy("date")
    days = calendar.select("portfolio_id", "date", F.row_number().over(by_date).alias("day"))
    ends = days.groupBy("portfolio_id").agg(F.max("day").alias("end"), F.array_sort(F.collect_list("date")).alias("dates"))
    own = specs.select("bt_id", "portfolio_id", "initial_cash")
    # numbered days take little room in files but much in memory, so they are never gathered for a broadcast
    trades = ledger.join(own, "bt_id").join(days.hint("merge"), ["portfolio_id", "date"])

    # positions: from the day of a ticker's trades to the day before its next ones
    position = trades.groupBy("bt_id", "portfolio_id", "ticker", "day").agg(F.max_by("position_after", "seq").alias("held"))
    until = F.lead("day").over(Window.partitionBy("bt_id", "ticker").orderBy("day"))
    stretches = position.withColumn("until", until).where("held > 0")
    closes = asof.groupBy("portfolio_id", "ticker").agg(F.array_sort(F.collect_list(F.struct("date", "close"))).alias("closes"))
    width = int(specs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # dealt out at full width: each stretch becomes as many rows as it has days
    cut = F.slice("closes", F.col("day"), F.coalesce("until", F.size("closes") + 1) - F.col("day"))
    holdings = (stretches.repartition(width, "portfolio_id", "ticker").join(closes, ["portfolio_id", "ticker"])
                .select("bt_id", "held", F.inline(cut))
                .select("bt_id", "date", F.lit(None).cast("double").alias("cash"), (F.col("held") * F.coalesce("close", F.lit(0.0))).alias("worth")))

    # cash: the initial cash up to the first trade, then what each day of trades leaves
    left = trades.groupBy("bt_id", "portfolio_id", "day").agg(F.max_by("cash_after", "seq").alias("cash"))
    start = own.select("bt_id", "portfolio_id", F.lit(0).alias("day"), F.col("initial_cash").alias("cash"))
    until = F.coalesce(F.lead("day").over(Window.partitionBy("bt_id").orderBy("day")), F.col("end") + 1)
    first = F.greatest("day", F.lit(1))
    cash = (left.unionByName(start).repartition(width, "bt_id").join(ends, "portfolio_id")
            .select("bt_id", "cash", "dates", first.alias("first"), until.alias("until"))
            .select("bt_id", "cash", F.explode(F.slice("dates", F.col("first"), F.greatest(F.col("until") - F.col("first"), F.lit(0)))).alias("date"))
            .select("bt_id", "date", "cash", F.lit(0.0).alias("worth")))
    return (cash.unionByName(holdings).groupBy("bt_id", "date").agg(F.max("cash").alias("cash"), F.sum("worth").alias("_worth"))
            .select("bt_id", "date", "cash", (F.col("cash") + F.col("_worth")).alias("portfolio_value")))


def buy_and_hold_trades(bench: DataFrame, univ: DataFrame, calendar: DataFrame, clean: DataFrame) -> DataFrame:
    """Benchmark purchases per (portfolio_id, initial_cash).

    Each universe member gets initial_cash / N; members priced on the first
    calendar date are bought in ticker_rank order when at least one whole share
    fits in the remaining cash.  Unpriced or unaffordable members are never
    bought but still count in N.
    """
    n = univ.groupBy("portfolio_id").agg(F.count("*").alias("_n"))
    first = calendar.groupBy("portfolio_id").agg(F.min("date").alias("date"))
    cand = (bench.join(n, "portfolio_id").join(first, "portfolio_id")
            .join(univ.select("portfolio_id", "ticker", "ticker_rank"), "portfolio_id")
            .join(clean.select("ticker", "date", "close"), ["ticker", "date"])
            .withColumn("_budget", F.col("initial_cash") / F.col("_n"))
            .withColumn("shares", floor_div(F.col("_budget"), F.col("close")))
            .withColumn("_cost", F.col("shares") * F.col("close"))
            .filter(F.col("shares") >= 1))
    w = (Window.partitionBy("portfolio_id", "initial_cash").orderBy("ticker_rank")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spent = F.sum("_cost").over(w)
    return (cand.withColumn("_spent", spent)
            .filter(F.col("_cost") <= F.col("initial_cash") - (F.col("_spent") - F.col("_cost")))
            .select("portfolio_id", "initial_cash", "ticker", "date",
                    F.lit("BUY (BENCHMARK)").alias("action"), F.col("close").alias("price"),
                    F.col("shares").cast("bigint").alias("shares"),
                    (F.col("initial_cash") - F.col("_spent")).alias("cash_after"), "ticker_rank"))


def buy_and_hold_curve(bench: DataFrame, bh_trades: DataFrame, asof: DataFrame) -> DataFrame:
    """(portfolio_id, initial_cash, date, portfolio_value) of the benchmark."""
    bought = (bh_trades.groupBy("portfolio_id", "initial_cash", "ticker").agg(F.sum("shares").alias("shares"), F.min("cash_after").alias("left"))
              .groupBy("portfolio_id", "initial_cash")
              .agg(F.min("left").alias("_left"), F.map_from_entries(F.collect_list(F.struct("ticker", "shares"))).alias("_shares")))
    start = bench.join(bought, ["portfolio_id", "initial_cash"], "left").select(
        "portfolio_id", "initial_cash", F.coalesce("_left", "initial_cash").alias("_left"), "_shares")
    # each benchmark carries what it bought, one entry per member, so closes meet it without a shuffle
    worth = F.coalesce(F.col("_shares")[F.col("ticker")] * F.col("close"), F.lit(0.0))
    return (fan_out(asof, start, "portfolio_id").groupBy("portfolio_id", "initial_cash", "date")
            .agg((F.first("_left") + F.sum(worth)).alias("portfolio_value")))
