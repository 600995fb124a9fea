"""Experiment jobs: the metric store, run listings and model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session as S
from tidemark.operators import experiments as E
from tidemark.sources.tables import read_table, table_path

STORE_SCHEMA = ("run_id string, key string, step bigint, value double, logged_at timestamp, "
                "experiment_id bigint")


def _store_dir(spark: SparkSession, source_dir: str) -> str:
    return S.table_dir(spark, "metric_store", S.source_tag(table_path(source_dir, "runs")) + S.code_tag())


def append_metric_records(spark: SparkSession, store: str, delivery: DataFrame, runs: DataFrame) -> None:
    """Append resolved records of a delivery to the store, partitioned by experiment.

    Records already in the store (same key, time and value) are not
    appended again, so a restart or a replay of the delivery adds nothing.
    """
    fresh = E.with_experiment(E.resolve_metric_records(delivery), runs)
    if S.path_exists(spark, store):
        have = spark.read.schema(STORE_SCHEMA).parquet(store)
        same = [fresh[c] == have[c] for c in ("run_id", "key", "step", "logged_at")]
        fresh = fresh.join(have, [*same, fresh["value"].eqNullSafe(have["value"])], "left_anti")    # missing values are null
    (fresh.select("run_id", "key", "step", "value", "logged_at", "experiment_id")
     .write.mode("append").partitionBy("experiment_id").parquet(store))


def read_metric_store(spark: SparkSession, store: str) -> DataFrame:
    """Current value per (run, key, step) across all appended deliveries."""
    rows = spark.read.schema(STORE_SCHEMA).parquet(store)
    best = F.max(F.struct("logged_at", "value", "experiment_id")).alias("w")
    return (rows.groupBy("run_id", "key", "step").agg(best)
            .select(F.col("w.experiment_id").alias("experiment_id"), "run_id", "key", "step",
                    F.col("w.value").alias("value"), F.col("w.logged_at").alias("logged_at")))


def append_run_records(spark: SparkSession, source_dir: str) -> DataFrame:
    runs = read_table(spark, source_dir, "runs")
    store = _store_dir(spark, source_dir)
    append_metric_records(spark, store, read_table(spark, source_dir, "metric_log"), runs)
    return read_metric_store(spark, store)


def metric_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolved metric records of the delivery (the store's content for it)."""
    return E.resolve_metric_records(read_table(spark, source_dir, "metric_log"))


def run_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.run_search(read_table(spark, source_dir, "runs"), metric_records(spark, source_dir))


def clean_metric_keys(spark, source_dir):
    return E.clean_metric_keys(run_search(spark, source_dir))


def early_stopping_summary(spark, source_dir):
    return E.early_stopping(metric_records(spark, source_dir))


def best_trial(spark, source_dir):
    return E.best_trial(run_search(spark, source_dir))


def best_detector_run(spark, source_dir):
    return E.best_detector_run(run_search(spark, source_dir)).drop("experiment_name")


def runs_with_weights(spark, source_dir):
    return E.runs_with_weights(read_table(spark, source_dir, "runs"))


def promote_best_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register each detector experiment's winner (with weights) as a Production version.

    New versions are appended to a registry table beside the delivered one;
    rerunning after success finds the winner registered and adds nothing.
    """
    runs = read_table(spark, source_dir, "runs")
    winners = E.best_detector_run(E.run_search(runs, metric_records(spark, source_dir)))
    delivered = read_table(spark, source_dir, "model_versions").select(
        "name", "version", "run_id", "stage", "description")
    registry = S.table_dir(spark, "model_registry",
                           S.source_tag(table_path(source_dir, "model_versions")) + S.code_tag())
    cols = ["name", "version", "run_id", "stage", "description"]
    appended = (spark.read.schema("name string, version bigint, run_id string, stage string, description string, "
                                  "score double").parquet(registry)
                if S.path_exists(spark, registry) else None)
    versions = delivered if appended is None else delivered.unionByName(appended.select(*cols))
    cand = E.promotion_candidates(winners, E.runs_with_weights(runs), versions).checkpoint()
    new = cand.filter(~F.col("already_registered")).select(*cols, "score")
    new.write.mode("append").parquet(registry)
    return cand.select("name", "version", "run_id", "stage", "score")
