"""How far backtest results can be trusted: changed by later data, or chosen with hindsight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session as S
from tidemark.operators import backtest as B
from tidemark.operators import bars as BARS
from tidemark.plans import market as M
from tidemark.sources.tables import read_table

_PRICES = ["open", "high", "low", "close"]
_RESULTS = ["status", "total_return", "beats_benchmark"]


def changed_bars(before: DataFrame, after: DataFrame, portfolios: DataFrame) -> DataFrame:
    """``portfolio_id, changed_bars``: member bars that only one of two clean tables holds, or that differ in price."""
    prices = F.struct(*_PRICES)
    versions = before.select("ticker", "date", prices.alias("p")).unionByName(after.select("ticker", "date", prices.alias("p")))
    changed = (versions.groupBy("ticker", "date").agg(F.count("*").alias("n"), F.min("p").alias("low"), F.max("p").alias("high"))
               .where((F.col("n") == 1) | (F.col("low") != F.col("high"))).groupBy("ticker").agg(F.count("*").alias("n")))
    members = B.U.portfolio_members(portfolios, before).select("portfolio_id", "ticker")
    return members.join(changed, "ticker").groupBy("portfolio_id").agg(F.sum("n").alias("changed_bars"))


def backtest_restatements(spark: SparkSession, source_dir: str, cutoff: str = "2024-07-01T00:00:00Z", end_date: str = "2024-06-01") -> DataFrame:
    """Compare each request's result on the bars known at ``cutoff`` with its result on all bars.

    Both versions end before ``end_date``, so they differ by late bars and corrections
    alone. Only requests whose portfolio has changed bars are tested again; the others
    keep their first result. One row per request that ran in either version.
    """
    raw = read_table(spark, source_dir, "bars").where(F.col("date") < F.lit(end_date).cast("date"))
    before = S.materialize(spark, BARS.clean_bars(raw.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp"))), "bars-before")
    after = M.clean_bars(spark, source_dir).where(F.col("date") < F.lit(end_date).cast("date"))
    portfolios = read_table(spark, source_dir, "portfolios")
    changed = S.materialize(spark, changed_bars(before, after, portfolios), "changed-bars")
    resolved = M.resolved_strategy_params(spark, source_dir)

    def results(clean: DataFrame, requests: DataFrame, version: str) -> DataFrame:
        rows = M.summarize(B.Market.build(clean, portfolios), requests)
        return rows.select("request_id", *[F.col(c).alias(f"{c}_{version}") for c in _RESULTS])

    first = results(before, resolved, "before")
    again = results(after, resolved.join(changed, "portfolio_id", "left_semi"), "after").withColumn("again", F.lit(True))
    rows = (resolved.select("request_id", "portfolio_id").join(changed, "portfolio_id", "left").join(first, "request_id").join(again, "request_id", "left")
            .withColumns({f"{c}_after": F.when(F.col("again"), F.col(f"{c}_after")).otherwise(F.col(f"{c}_before")) for c in _RESULTS}))
    same = F.lit(True)
    for c in _RESULTS:
        same = same & F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    return rows.where("status_before = 'ok' or status_after = 'ok'").select(
        "request_id", "portfolio_id", F.coalesce("changed_bars", F.lit(0)).cast("long").alias("changed_bars"),
        *[f"{c}_{version}" for c in _RESULTS for version in ("before", "after")], (~same).alias("restated"))


def walk_forward_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Choose crossover windows on one year and trade them in the next, for every portfolio and year.

    Each window pair is tested once per year, with fresh cash; a year's result serves
    as the test of that year and as the choice for the next. Signals, members and
    closes of a year use no later bar.
    """
    m = B.yearly(M.market(spark, source_dir))
    specs = M._specs_from_grid(M._priced_portfolios(m), M.crossover_grid(), 1000)
    year_of = lambda key: F.pmod(F.floor(key), F.lit(10_000)).cast("int")
    bt = B.run(m, specs, settle=F.year("date") == year_of(F.col("bt_id") / 1000))
    results = (B.strategy_summary(bt).join(bt.specs.select("bt_id", "portfolio_id", "short_window", "long_window"), "bt_id")
               .join(B.benchmark_summary(bt).select("portfolio_id", F.col("total_return").alias("benchmark_return")), "portfolio_id", "left")
               .select(F.floor(F.col("portfolio_id") / 10_000).alias("portfolio_id"), year_of(F.col("portfolio_id")).alias("year"), "short_window",
                       "long_window", "total_return", "max_drawdown", "sharpe_ratio", "benchmark_return"))
    results = S.materialize(spark, results, "yearly-results")
    windows = F.struct("short_window", "long_window", "total_return")
    chosen = (results.groupBy("portfolio_id", "year").agg(F.min_by(windows, F.struct(-F.col("total_return"), "short_window", "long_window")).alias("w"))
              .select("portfolio_id", (F.col("year") + 1).alias("year"), "w.short_window", "w.long_window", F.col("w.total_return").alias("train_return")))
    return chosen.join(results, ["portfolio_id", "year", "short_window", "long_window"]).select(
        "portfolio_id", "year", "short_window", "long_window", "train_return", F.col("total_return").alias("test_return"), "max_drawdown",
        "sharpe_ratio", "benchmark_return", (F.col("total_return") > F.col("benchmark_return")).alias("beats_benchmark"))
