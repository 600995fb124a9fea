"""Streaming bar ingest and live crossover signals.

Raw bars arrive as files.  Each micro-batch goes through ``foreachBatch``:

1. its valid rows are written to the candidate store under their batch id
   (partitioned by month) and its invalid rows to the quarantine, both with
   overwrite of that batch's folder, so a replayed batch writes the same
   files again instead of adding copies;
2. the clean table is rebuilt only for the months the batch touched, from all
   candidates of those months, and those months are replaced by dynamic
   partition overwrite.  The clean table is derived from the candidates and
   never read to write itself, so a restart at any point converges.

The winner of a (ticker, date) is chosen by the same order as the batch
ingest, so after the whole table has arrived the clean table equals it,
whatever the micro-batch split and however late a correction arrives.

Crossover signals are recomputed for the tickers a batch touched, over each
ticker's full clean history, and stored under the batch id with a marker
row per recomputed ticker; the current signals of a ticker are those of the
last batch that recomputed it, so a signal invalidated by a late correction
disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark import session as S
from tidemark.functions.symbols import normalize_symbol
from tidemark.operators import bars as BARS
from tidemark.operators.signals import ticker_crossover_signals
from tidemark.sources.tables import SCHEMAS, table_path

CANDIDATE_SCHEMA = ("raw_ticker string, ticker string, date date, open double, high double, low double, "
                    "close double, volume double, feed string, loaded_at timestamp, batch_id long, month date")
REJECT_SCHEMA = "raw_ticker string, ticker string, date date, loaded_at timestamp, reason string, batch_id long"
SIGNAL_SCHEMA = "ticker string, date date, action string, quantity double, batch_id long"
TOUCHED_SCHEMA = "ticker string, batch_id long"


class BarStore:
    """Folders of one streaming ingest: candidates, quarantine, clean table and signals."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.candidates = f"{self.root}/candidates"
        self.rejects = f"{self.root}/rejects"
        self.clean = f"{self.root}/clean"
        self.signals = f"{self.root}/signals"
        self.touched = f"{self.root}/touched"
        self.checkpoint = f"{self.root}/_checkpoint"

    # -------------------------------------------------------------- one micro-batch

    def apply_batch(self, spark: SparkSession, raw: DataFrame, batch_id: int, with_signals: bool) -> None:
        tagged = (raw.withColumnRenamed("ticker", "raw_ticker")
                  .withColumn("ticker", normalize_symbol(F.col("raw_ticker")))
                  .withColumn("reason", BARS.reject_reason())
                  .persist())
        try:
            (tagged.filter(F.col("reason").isNotNull())
             .select("raw_ticker", "ticker", "date", "loaded_at", "reason")
             .write.mode("overwrite").parquet(f"{self.rejects}/batch_id={batch_id}"))
            valid = (tagged.filter(F.col("reason").isNull())
                     .select("raw_ticker", *BARS.CLEAN_COLUMNS)
                     .withColumn("month", F.trunc("date", "month")))
            # dealt by month, else every task would write a file for each month
            valid.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{self.candidates}/batch_id={batch_id}")
            months = [r["month"] for r in valid.select("month").distinct().collect()]  # at most one per month
            tickers = valid.select("ticker").distinct()
            if months:
                self._rebuild_months(spark, months)
            if with_signals:
                self._recompute_signals(spark, tickers, batch_id)
        finally:
            tagged.unpersist()

    def _rebuild_months(self, spark: SparkSession, months: list) -> None:
        cands = spark.read.schema(CANDIDATE_SCHEMA).parquet(self.candidates)
        touched = cands.filter(F.col("month").isin(months))  # partition pruning on month
        merged = (BARS.winners_by_key(touched.select(*BARS.CLEAN_COLUMNS))
                  .withColumn("month", F.trunc("date", "month")))
        (merged.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(self.clean))

    def _recompute_signals(self, spark: SparkSession, tickers: DataFrame, batch_id: int) -> None:
        hist = self.read_clean(spark).join(tickers, "ticker", "left_semi")
        sig = ticker_crossover_signals(hist)
        sig.write.mode("overwrite").parquet(f"{self.signals}/batch_id={batch_id}")
        tickers.write.mode("overwrite").parquet(f"{self.touched}/batch_id={batch_id}")

    # -------------------------------------------------------------- views

    def read_clean(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(", ".join([
            "ticker string", "date date", "open double", "high double", "low double", "close double",
            "volume double", "feed string", "loaded_at timestamp", "month date"])).parquet(self.clean) \
            .select(*BARS.CLEAN_COLUMNS)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        """Invalid rows plus every valid row that lost its key, as the batch ingest reports them."""
        invalid = spark.read.schema(REJECT_SCHEMA).parquet(self.rejects).select(*BARS.REJECT_COLUMNS)
        cands = spark.read.schema(CANDIDATE_SCHEMA).parquet(self.candidates)
        w = Window.partitionBy("ticker", "date").orderBy(*[F.col(c).desc() for c in BARS.WINNER_ORDER])
        losers = (cands.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") > 1)
                  .select("raw_ticker", "ticker", "date", "loaded_at", F.lit("superseded").alias("reason")))
        return invalid.unionByName(losers)

    def read_signals(self, spark: SparkSession) -> DataFrame:
        last = (spark.read.schema(TOUCHED_SCHEMA).parquet(self.touched)
                .groupBy("ticker").agg(F.max("batch_id").alias("batch_id")))
        sig = spark.read.schema(SIGNAL_SCHEMA).parquet(self.signals)
        return sig.join(last, ["ticker", "batch_id"], "left_semi").select("ticker", "date", "action", "quantity")


def run_bar_stream(spark: SparkSession, source: str, store: BarStore, with_signals: bool = False,
                   max_files_per_trigger: int | None = 1, pattern: str = "*.parquet") -> None:
    """Process every file delivered at ``source`` so far, then stop.

    ``source`` is a folder of raw bar parquet files, of which those matching
    ``pattern`` are read; each micro-batch takes up to ``max_files_per_trigger`` files, or
    with None all that wait, so that a backlog is merged once and not file by file.  The checkpoint
    records finished batches, so a rerun continues where the last one ended.
    """
    reader = spark.readStream.schema(SCHEMAS["bars"]).option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: store.apply_batch(df.sparkSession, df, batch_id, with_signals))
             .option("checkpointLocation", store.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _store_for(spark: SparkSession, source_dir: str, name: str) -> BarStore:
    tag = S.source_tag(table_path(source_dir, "bars")) + S.code_tag()
    return BarStore(f"{S.shared_root(spark)}/tidemark/streams/{name}/{tag}")


def stream_bar_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean bars kept current by the streaming ingest of the delivered bars."""
    store = _store_for(spark, source_dir, "bar_ingest")
    source, pattern = S.stream_location(spark, source_dir, "bars")
    run_bar_stream(spark, source, store, max_files_per_trigger=None, pattern=pattern)
    return store.read_clean(spark)


def stream_crossover_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """20/30 crossover signals per ticker, kept current as bars stream in."""
    store = _store_for(spark, source_dir, "crossover")
    source, pattern = S.stream_location(spark, source_dir, "bars")
    run_bar_stream(spark, source, store, with_signals=True, max_files_per_trigger=None, pattern=pattern)
    return store.read_signals(spark)
