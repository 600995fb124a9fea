"""A tracking store of training runs and a model registry, kept as parquet tables.

Runs, their stepped metrics and registered model versions are appended to
tables under the shared folder.  Run ids are derived from the experiment,
the run name and the input tag, so recording the same run again (after a
restart, say) adds nothing: every append is an anti-join on its key first.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import session as S
from tidemark.operators.experiments import latest_metrics

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment_name", T.StringType()),
    T.StructField("parent_run_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
])

METRIC_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

VERSION_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])


def run_id(experiment: str, run_name: str, tag: str) -> str:
    return hashlib.md5(f"{experiment}/{run_name}/{tag}".encode()).hexdigest()


def _store(spark: SparkSession, table: str) -> str:
    return f"{S.shared_root(spark)}/tidemark/tracking/{table}"


def _append_new(spark: SparkSession, rows: DataFrame, table: str, key: list[str]) -> None:
    path = _store(spark, table)
    if S.path_exists(spark, path):
        rows = rows.join(spark.read.schema(rows.schema).parquet(path).select(*key), key, "left_anti")
    rows.write.mode("append").parquet(path)


def record_runs(spark: SparkSession, runs: list[dict], metrics: list[dict]) -> None:
    """Append run records and their metrics once each.

    ``runs`` hold run_id, experiment_name, parent_run_id, run_name, status and
    params; ``metrics`` hold run_id, key, step and value.  These are result
    records of a training job (one per run and epoch), built on the driver.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_rows = [(r["run_id"], r["experiment_name"], r.get("parent_run_id"), r["run_name"], r["status"], now,
                 {k: str(v) for k, v in r.get("params", {}).items()}) for r in runs]
    _append_new(spark, spark.createDataFrame(run_rows, RUN_SCHEMA), "runs", ["run_id"])
    if metrics:
        metric_rows = [(m["run_id"], m["key"], int(m["step"]),
                        None if m["value"] is None or m["value"] != m["value"] else float(m["value"]), now)
                       for m in metrics]
        _append_new(spark, spark.createDataFrame(metric_rows, METRIC_SCHEMA), "metrics",
                    ["run_id", "key", "step"])


def recorded_runs(spark: SparkSession) -> DataFrame:
    return spark.read.schema(RUN_SCHEMA).parquet(_store(spark, "runs"))


def recorded_metrics(spark: SparkSession) -> DataFrame:
    return spark.read.schema(METRIC_SCHEMA).parquet(_store(spark, "metrics"))


def artifact_dir(spark: SparkSession, run: str) -> str:
    """Folder for the files that a run leaves behind."""
    return f"{_store(spark, 'artifacts')}/{run}"


def search_runs(spark: SparkSession, experiment: str) -> DataFrame:
    """Recorded runs of an experiment with their parameters and a map of their latest metrics."""
    metrics = latest_metrics(recorded_metrics(spark)).groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("metrics"))
    return recorded_runs(spark).where(F.col("experiment_name") == experiment).join(metrics, "run_id", "left")


def registered_run(spark: SparkSession, name: str, version: int) -> str:
    """Run behind a version registered here."""
    versions = spark.read.schema(VERSION_SCHEMA).parquet(_store(spark, "model_versions"))
    row = versions.where((F.col("name") == name) & (F.col("version") == version)).first()
    if row is None:
        raise LookupError(f"model {name} has no version {version}")
    return row.run_id


def register_version(spark: SparkSession, delivered_versions: DataFrame, name: str, run: str,
                     description: str, stage: str = "Production") -> DataFrame:
    """Register ``run`` as the next version of model ``name``, once.

    The next version follows the greatest version of the name in the delivered
    registry and in versions registered here.  Returns the registered row.
    """
    path = _store(spark, "model_versions")
    known = delivered_versions.select(*[f.name for f in VERSION_SCHEMA.fields])
    if S.path_exists(spark, path):
        mine = spark.read.schema(VERSION_SCHEMA).parquet(path)
        existing = mine.filter((F.col("name") == name) & (F.col("run_id") == run))
        if existing.limit(1).count():
            return existing
        known = known.unionByName(mine)
    top = known.filter(F.col("name") == name).agg(F.max("version").alias("v")).first()["v"] or 0
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(name, int(top) + 1, run, stage, description, now)], VERSION_SCHEMA)
    row.write.mode("append").parquet(path)
    return row
