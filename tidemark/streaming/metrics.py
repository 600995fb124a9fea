"""Streaming views of run metrics: latest values and hourly windows.

Metric records arrive as files, out of order and with repeats.  Each
micro-batch is written to a store under its batch id (overwrite of that
batch's folder, so a replay adds nothing), and the published views are
derived from the store with rules that do not depend on arrival order:

* latest values: the winning write of each (run, key, step) is the greatest
  (logged_at, value), NaN counting as missing, then the greatest step with a
  value wins for each (run, key);
* hourly windows: distinct rows per (run, key, UTC hour), rebuilt only for the
  days a batch touched and replaced by dynamic partition overwrite, so a row
  is counted however late it arrives, and exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session as S
from tidemark.functions.numeric import nan_to_null
from tidemark.operators import experiments as E
from tidemark.sources.tables import SCHEMAS, table_path

RECORD_SCHEMA = "run_id string, key string, step bigint, value double, logged_at timestamp, batch_id long"
ROW_SCHEMA = "run_id string, key string, step bigint, value double, logged_at timestamp, batch_id long, day date"
WINDOW_SCHEMA = ("run_id string, key string, window_start timestamp, rows bigint, avg_value double, "
                 "max_step bigint, day date")


class MetricStore:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.records = f"{self.root}/records"
        self.rows = f"{self.root}/rows"
        self.windows = f"{self.root}/windows"
        self.checkpoint = f"{self.root}/_checkpoint"

    def apply_latest(self, batch: DataFrame, batch_id: int) -> None:
        (E.resolve_metric_records(batch).select("run_id", "key", "step", "value", "logged_at")
         .write.mode("overwrite").parquet(f"{self.records}/batch_id={batch_id}"))

    def read_latest(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.schema(RECORD_SCHEMA).parquet(self.records)
        return E.latest_metrics(E.resolve_metric_records(rows.drop("batch_id")))

    def apply_windows(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        fresh = batch.distinct().withColumn("day", F.to_date("logged_at")).persist()
        try:
            # dealt by day, else every task would write a file for each day
            fresh.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{self.rows}/batch_id={batch_id}")
            days = [r["day"] for r in fresh.select("day").distinct().collect()]  # one row per day
        finally:
            fresh.unpersist()
        if not days:
            return
        rows = (spark.read.schema(ROW_SCHEMA).parquet(self.rows)
                .filter(F.col("day").isin(days))
                .select("run_id", "key", "step", "value", "logged_at", "day")
                .distinct())
        clean_value = nan_to_null(F.col("value"))
        agg = (rows.groupBy("run_id", "key", F.date_trunc("hour", "logged_at").alias("window_start"), "day")
               .agg(F.count("*").alias("rows"), F.avg(clean_value).alias("avg_value"),
                    F.max("step").alias("max_step")))
        (agg.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self.windows))

    def read_windows(self, spark: SparkSession) -> DataFrame:
        return (spark.read.schema(WINDOW_SCHEMA).parquet(self.windows)
                .select("run_id", "key", "window_start", "rows", "avg_value", "max_step"))


def run_metric_stream(spark: SparkSession, source: str, store: MetricStore, view: str,
                      max_files_per_trigger: int | None = 1, pattern: str = "*.parquet") -> None:
    """Process every metric file matching ``pattern`` in folder ``source`` so far, then stop.

    Each micro-batch takes up to ``max_files_per_trigger`` files, or with None all that wait.
    """
    reader = spark.readStream.schema(SCHEMAS["metric_log"]).option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    if view == "latest":
        sink = lambda df, batch_id: store.apply_latest(df, batch_id)
    else:
        sink = lambda df, batch_id: store.apply_windows(df.sparkSession, df, batch_id)
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{store.checkpoint}_{view}")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _store_for(spark: SparkSession, source_dir: str, name: str) -> MetricStore:
    tag = S.source_tag(table_path(source_dir, "metric_log")) + S.code_tag()
    return MetricStore(f"{S.shared_root(spark)}/tidemark/streams/{name}/{tag}")


def stream_latest_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store_for(spark, source_dir, "latest_metrics")
    source, pattern = S.stream_location(spark, source_dir, "metric_log")
    run_metric_stream(spark, source, store, "latest", None, pattern)
    return store.read_latest(spark)


def stream_metric_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store_for(spark, source_dir, "metric_windows")
    source, pattern = S.stream_location(spark, source_dir, "metric_log")
    run_metric_stream(spark, source, store, "windows", None, pattern)
    return store.read_windows(spark)
