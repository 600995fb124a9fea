"""Market jobs: clean bars, universes, signals, ledgers, curves and comparisons.

Every public function takes ``(spark, source_dir)`` where ``source_dir`` holds
the delivered parquet tables, and returns the published DataFrame.  Clean
bars and their quarantine are published once per delivery (and code version)
under the shared folder, and every later job reads that table instead of
re-deduplicating raw rows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark import session as S
from tidemark.functions.numeric import round2
from tidemark.operators import backtest as B
from tidemark.operators import bars as BARS
from tidemark.operators import catalog as CAT
from tidemark.operators import indicators as IND
from tidemark.operators import ledger as L
from tidemark.operators import performance as P
from tidemark.operators import universe as U
from tidemark.sources import prices as PRICES
from tidemark.sources.tables import read_table, table_path

# ---------------------------------------------------------------- clean bars


_CLASSIFIED_SCHEMA = (
    "raw_ticker string, date date, open double, high double, low double, close double, "
    "volume double, feed string, loaded_at timestamp, ticker string, reason string, year int")


def _bars_tag(source_dir: str) -> str:
    return S.source_tag(table_path(source_dir, "bars")) + S.code_tag()


def publish_bars(spark: SparkSession, source_dir: str) -> str:
    """Classify raw bars once and publish clean rows and rejects together.

    One pass writes both outputs, partitioned by ``part`` (clean, rejected) and by the bar's
    year; the folder is renamed into place only when complete.
    """
    tag = _bars_tag(source_dir)
    final = S.table_dir(spark, "bars_classified", tag)
    if S.path_exists(spark, final + "/_SUCCESS"):
        return final
    classified = BARS.classify_bars(read_table(spark, source_dir, "bars"))
    out = classified.withColumn("part", F.when(F.col("reason").isNull(), "clean").otherwise("rejected"))
    return S.publish_once(spark, out.withColumn("year", F.year("date")), "bars_classified", tag,
                          partition_by=["part", "year"])


def _classified(spark: SparkSession, source_dir: str, part: str) -> DataFrame:
    rows = spark.read.schema(_CLASSIFIED_SCHEMA + ", part string").parquet(publish_bars(spark, source_dir))
    return rows.filter(F.col("part") == part)


def clean_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    return _classified(spark, source_dir, "clean").select(*BARS.CLEAN_COLUMNS)


def ingest_price_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean bar per (ticker, date): the winning valid row of each key."""
    return clean_bars(spark, source_dir)


def price_bar_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row that is not a clean bar, with the first reason that applies."""
    return _classified(spark, source_dir, "rejected").select(*BARS.REJECT_COLUMNS)


def upsert_price_bars(spark: SparkSession, source_dir: str,
                      cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Initial load of rows delivered before ``cutoff``, then a keyed merge of the rest."""
    raw = read_table(spark, source_dir, "bars")
    before = F.col("loaded_at") < F.to_timestamp(F.lit(cutoff))
    table = S.staging_dir(spark, "clean_bars_table")
    PRICES.initial_load(spark, table, raw.filter(before))
    later = raw.filter(~before | F.col("loaded_at").isNull())
    PRICES.merge_batch(spark, table, later)
    PRICES.merge_batch(spark, table, later)  # a replayed delivery changes nothing
    return PRICES.read_clean_table(spark, table)


def export_prices_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean bars as a header CSV sorted by date then ticker; return the rows read back."""
    out = S.staging_dir(spark, "prices_csv")
    return PRICES.write_prices_csv(spark, clean_bars(spark, source_dir), out)


def lookback_window_bars(spark: SparkSession, source_dir: str, end_date: str = "2025-01-01",
                         days: int = 1825) -> DataFrame:
    """Clean bars of the ``days`` days before ``end_date``; only the years that these touch are read."""
    end = date.fromisoformat(end_date)
    years = F.col("year").between((end - timedelta(days)).year, (end - timedelta(1)).year)
    return BARS.lookback_window(_classified(spark, source_dir, "clean").filter(years), end_date, days)


def technical_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    return IND.technical_indicators(clean_bars(spark, source_dir))

# ---------------------------------------------------------------- universes


def market(spark: SparkSession, source_dir: str) -> B.Market:
    return B.Market.build(clean_bars(spark, source_dir), read_table(spark, source_dir, "portfolios"))


def portfolio_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return market(spark, source_dir).members


def portfolio_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return market(spark, source_dir).calendar


def asof_closes(spark: SparkSession, source_dir: str) -> DataFrame:
    return market(spark, source_dir).asof


def close_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return U.close_matrix(market(spark, source_dir).asof)

# ---------------------------------------------------------------- requests


def resolved_strategy_params(spark: SparkSession, source_dir: str) -> DataFrame:
    return CAT.resolve_params(read_table(spark, source_dir, "backtest_requests"))


def request_backtests(spark: SparkSession, source_dir: str) -> B.Backtests:
    specs = CAT.request_specs(resolved_strategy_params(spark, source_dir))
    return B.run(market(spark, source_dir), specs)


def _strategy_signals(spark, source_dir, strategy: str) -> DataFrame:
    resolved = resolved_strategy_params(spark, source_dir)
    specs = CAT.request_specs(resolved.filter(F.col("strategy") == strategy))
    m = market(spark, source_dir)
    from tidemark.operators.signals import backtest_signals
    return backtest_signals(specs, m.univ, m.clean).select(
        F.col("bt_id").alias("request_id"), "ticker", "date", "action", "quantity")


def ma_crossover_signals(spark, source_dir):
    return _strategy_signals(spark, source_dir, "ma_crossover")


def momentum_signals(spark, source_dir):
    return _strategy_signals(spark, source_dir, "momentum")


def mean_reversion_signals(spark, source_dir):
    return _strategy_signals(spark, source_dir, "mean_reversion")


def breakout_signals(spark, source_dir):
    return _strategy_signals(spark, source_dir, "breakout")


def trade_ledger(spark, source_dir):
    bt = request_backtests(spark, source_dir)
    return (L.ledger_ok(bt.ledger)
            .select(F.col("bt_id").alias("request_id"), "seq", "date", "ticker", "action",
                    "price", "shares", "cash_after"))


def equity_curve(spark, source_dir):
    bt = request_backtests(spark, source_dir)
    return bt.curve.select(F.col("bt_id").alias("request_id"), "date", "cash", "portfolio_value")


def _for_requests(bt: B.Backtests, benchmark: DataFrame) -> DataFrame:
    """Rows of a benchmark table for each request with that portfolio and cash."""
    return bt.specs.select("bt_id", "portfolio_id", "initial_cash").join(benchmark, ["portfolio_id", "initial_cash"])


def buy_and_hold_trades(spark, source_dir):
    bt = request_backtests(spark, source_dir)
    return _for_requests(bt, bt.bench_trades).select(F.col("bt_id").alias("request_id"), "ticker", "date", "action",
                                                     "price", "shares", "cash_after")


def buy_and_hold_curve(spark, source_dir):
    bt = request_backtests(spark, source_dir)
    return _for_requests(bt, bt.bench_curve).select(F.col("bt_id").alias("request_id"), "date", "portfolio_value")


def daily_returns(spark, source_dir):
    bt = request_backtests(spark, source_dir)
    return (P.daily_returns(bt.curve, ["bt_id"])
            .withColumnRenamed("bt_id", "request_id"))


def drawdown_series(spark, source_dir):
    bt = request_backtests(spark, source_dir)
    return P.drawdown_series(bt.curve, ["bt_id"]).withColumnRenamed("bt_id", "request_id")


def performance_summary(spark, source_dir):
    bt = request_backtests(spark, source_dir)
    return B.strategy_summary(bt).withColumnRenamed("bt_id", "request_id")

# ---------------------------------------------------------------- service results

SUMMARY_COLUMNS = ["request_id", "portfolio_id", "strategy", "status", "total_return",
                   "annualized_return", "max_drawdown", "sharpe_ratio", "benchmark_return",
                   "outperformance", "beats_benchmark", "trades"]


def summarize_requests(spark: SparkSession, source_dir: str, resolved: DataFrame) -> DataFrame:
    """Result rows for the given resolved requests (any status)."""
    return summarize(market(spark, source_dir), resolved)


def summarize(m: B.Market, resolved: DataFrame) -> DataFrame:
    """Result rows of resolved requests on a market; a backtest that could not be settled is 'failed'."""
    bt = B.run(m, CAT.request_specs(resolved))
    comp = B.comparison(bt).withColumnRenamed("bt_id", "request_id").drop("portfolio_id", "strategy")
    failed = L.failures(bt.ledger).select(F.col("bt_id").alias("request_id"), F.lit(True).alias("_failed"))
    priced = m.univ.select("portfolio_id").distinct().withColumn("_priced", F.lit(True))
    status = (F.when((F.col("status") == "ok") & F.col("_priced").isNull(), "no_prices")
              .when(F.col("_failed"), "failed").otherwise(F.col("status")))
    return (resolved.join(priced, "portfolio_id", "left").join(failed, "request_id", "left")
            .withColumn("status", status)
            .join(comp, "request_id", "left")
            .select(*SUMMARY_COLUMNS))


def backtest_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One result row per request, appended to a results table.

    The results table is keyed by request_id: a rerun after a stop computes
    only the requests that have no row yet, so nothing is written twice.
    """
    resolved = resolved_strategy_params(spark, source_dir)
    results = S.table_dir(spark, "backtest_results",
                          S.source_tag(table_path(source_dir, "bars"), table_path(source_dir, "portfolios"),
                                       table_path(source_dir, "backtest_requests")) + S.code_tag())
    if S.path_exists(spark, results):
        # the declared type lets a folder be read that a stopped first write left empty
        done = spark.read.schema("request_id long").parquet(results)
        todo = resolved.join(done, "request_id", "left_anti")
    else:
        todo = resolved
    summary = summarize_requests(spark, source_dir, todo)
    summary.write.mode("append").parquet(results)
    return (spark.read.schema(summary.schema).parquet(results).join(resolved.select("request_id"), "request_id", "left_semi")
            .dropDuplicates(["request_id"]).select(*SUMMARY_COLUMNS))


def comparison_counts(spark, source_dir):
    summary = backtest_summary(spark, source_dir)
    return summary.groupBy("portfolio_id").agg(
        F.count("*").alias("requested"),
        F.count_if(F.col("status") == "ok").alias("successful"),
        F.count_if(F.coalesce(F.col("beats_benchmark"), F.lit(False))).alias("beating"),
    )


def strategy_leaderboard(spark, source_dir):
    ok = backtest_summary(spark, source_dir).filter(F.col("status") == "ok")
    return ok.groupBy("strategy").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("beats_benchmark")).alias("beating"),
        F.avg("outperformance").alias("avg_outperformance"),
        F.min_by("request_id", F.struct(-F.col("total_return"), F.col("request_id"))).alias("best_request_id"),
    )


def comparison_curves(spark, source_dir):
    bt = request_backtests(spark, source_dir)
    bench = _for_requests(bt, bt.bench_curve)
    strat = bt.curve.select(F.col("bt_id").alias("request_id"), "date",
                            F.col("portfolio_value").alias("strategy"), "cash")
    series = strat.unpivot(["request_id", "date"], ["strategy", "cash"], "series", "value")
    bench_rows = bench.select(F.col("bt_id").alias("request_id"), F.lit("benchmark").alias("series"),
                              "date", F.col("portfolio_value").alias("value"))
    return series.select("request_id", "series", "date", "value").unionByName(bench_rows)


def backtest_report_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """One JSON document per runnable request, also written as JSON lines to a folder."""
    resolved = resolved_strategy_params(spark, source_dir)
    m = market(spark, source_dir)
    bt = B.run(m, CAT.request_specs(resolved))
    strat = B.strategy_summary(bt)
    bench = B.benchmark_summary(bt)
    comp = B.comparison(bt).select("bt_id", "outperformance", "beats_benchmark")
    metrics = ["total_return", "annualized_return", "max_drawdown", "sharpe_ratio"]
    curve = (bt.curve.groupBy("bt_id").agg(F.array_sort(F.collect_list(F.struct(
        F.date_format("date", "yyyy-MM-dd").alias("date"), "portfolio_value", "cash"))).alias("equity_curve")))
    trades = (L.ledger_ok(bt.ledger).groupBy("bt_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "seq", F.date_format("date", "yyyy-MM-dd").alias("date"), "ticker", "action",
            "price", "shares", "cash_after"))).alias("_trades")))
    trades = trades.select("bt_id", F.transform("_trades", lambda t: t.dropFields("seq")).alias("trades"))
    params = F.struct(*[F.col(c) for c in CAT.PARAMS]).alias("parameters")
    doc = (bt.specs.select("bt_id", "strategy", params)
           .join(strat.select("bt_id", F.struct(*metrics).alias("summary")), "bt_id")
           .join(bt.specs.select("bt_id", "portfolio_id", "initial_cash")
                 .join(bench.select("portfolio_id", "initial_cash", F.struct(*metrics).alias("benchmark")),
                       ["portfolio_id", "initial_cash"]).select("bt_id", "benchmark"), "bt_id")
           .join(comp, "bt_id")
           .join(curve, "bt_id", "left")
           .join(trades, "bt_id", "left")
           .select(F.col("bt_id").alias("request_id"),
                   F.to_json(F.struct(
                       F.col("bt_id").alias("request_id"), "strategy", "parameters", "summary",
                       "benchmark", "outperformance", "beats_benchmark",
                       F.coalesce("equity_curve", F.array()).alias("equity_curve"),
                       F.coalesce("trades", F.array()).alias("trades"))).alias("document")))
    out = S.staging_dir(spark, "backtest_reports")
    doc.select("document").write.text(out)
    return spark.read.text(out).select(
        F.get_json_object("value", "$.request_id").cast("bigint").alias("request_id"),
        F.col("value").alias("document"))

# ---------------------------------------------------------------- batch comparisons


def _priced_portfolios(m: B.Market) -> DataFrame:
    return m.univ.select("portfolio_id").distinct()


def _specs_from_grid(portfolios: DataFrame, grid: list[dict], id_scale: int) -> DataFrame:
    """Spec rows for every portfolio and grid entry, made with a generator (no join)."""
    entries = F.array(*[F.struct(F.lit(i).alias("idx"), *[
        F.lit(row[c]).cast("bigint" if c in CAT.WINDOW_PARAMS else "double").alias(c) if c != "strategy"
        else F.lit(row[c]).alias(c) for c in ["strategy", *CAT.PARAMS]]) for i, row in enumerate(grid)])
    return (portfolios.select("portfolio_id", F.explode(entries).alias("g"))
            .select((F.col("portfolio_id") * id_scale + F.col("g.idx")).alias("bt_id"),
                    "portfolio_id", "g.strategy", *[F.col(f"g.{c}").alias(c) for c in CAT.PARAMS]))


def multi_strategy_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalog strategy at its defaults on every priced portfolio, against one benchmark."""
    m = market(spark, source_dir)
    grid = [dict(strategy=s, **CAT.default_params_row(s)) for s in CAT.STRATEGIES]
    specs = _specs_from_grid(_priced_portfolios(m), grid, 10)
    comp = B.comparison(B.run(m, specs))
    out = comp.select("portfolio_id", "strategy", "total_return", "annualized_return", "max_drawdown",
                      "sharpe_ratio", "benchmark_return", "outperformance", "beats_benchmark")
    path = S.staging_dir(spark, "strategy_comparison")
    out.write.parquet(path)
    return spark.read.parquet(path)


GRID_SHORT = list(range(5, 51, 5))
GRID_LONG = [20, 40, 60, 80, 100]


def crossover_grid() -> list[dict]:
    """Catalog defaults with every pair of a shorter and a longer window."""
    return [{**CAT.default_params_row("ma_crossover"), "short_window": sw, "long_window": lw, "strategy": "ma_crossover"}
            for lw in GRID_LONG for sw in GRID_SHORT if sw < lw]


def ma_window_grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crossover backtests over short x long windows, ranked by total return per portfolio."""
    m = market(spark, source_dir)
    specs = _specs_from_grid(_priced_portfolios(m), crossover_grid(), 1000)
    bt = B.run(m, specs)
    summ = B.strategy_summary(bt)
    w = Window.partitionBy("portfolio_id").orderBy(F.col("total_return").desc())
    return (summ.join(specs.select("bt_id", "portfolio_id", "short_window", "long_window"), "bt_id")
            .select("portfolio_id", "short_window", "long_window", "total_return", "sharpe_ratio",
                    "max_drawdown", F.rank().over(w).cast("int").alias("rank")))

# ---------------------------------------------------------------- approximate statistics


def return_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    from tidemark.operators import sketches
    return sketches.return_quantiles(clean_bars(spark, source_dir))


def active_tickers_per_month_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    from tidemark.operators import sketches
    return sketches.active_tickers_per_month(clean_bars(spark, source_dir))


# ---------------------------------------------------------------- user strategy code


def custom_strategy_signals(spark: SparkSession, source_dir: str, strategies=None) -> DataFrame:
    """Signals of user strategy code for every request leg, failures kept as error rows.

    Every request with a known or unknown strategy name is run against the
    registered code; ``strategies`` maps names to pandas functions and
    defaults to the strategy code shipped with the library.  Requests whose
    strategy has no code get an error row per ticker, and the others go on.
    """
    from tidemark.operators import custom as C

    resolved = resolved_strategy_params(spark, source_dir)
    m = market(spark, source_dir)
    legs = (resolved.filter(F.col("status").isin("ok", "unknown_strategy"))
            .join(m.univ.select("portfolio_id", "ticker"), "portfolio_id")
            .select("request_id", *C.STRATEGY_KEY, "ticker"))
    return C.run_strategies(legs, m.clean, strategies or C.USER_STRATEGIES)
