"""Experiment analytics over run records and stepped metric logs.

Metric records are resolved per (run, key, step) with a partial-aggregation
``max`` of (logged_at, value), so one very long run never meets a
single-task window.  Maps of parameters, tags and final metrics are built
per run, bounded by the number of keys a run logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark import session as S
from tidemark.functions.numeric import nan_to_null

DETECTOR_SCORE_KEYS = ["metrics/mAP50(B)", "metrics/precision(B)", "metrics/recall(B)"]


def resolve_metric_records(metric_log: DataFrame) -> DataFrame:
    """One value per (run_id, key, step): latest logged_at wins, then the greater value.

    NaN is stored as null; exact repeats collapse into one record.
    """
    win = F.max(F.struct(F.col("logged_at"), nan_to_null(F.col("value")).alias("value"))).alias("w")
    return (metric_log.groupBy("run_id", "key", "step").agg(win)
            .select("run_id", "key", "step", F.col("w.value").alias("value"), F.col("w.logged_at").alias("logged_at")))


def with_experiment(records: DataFrame, runs: DataFrame) -> DataFrame:
    return (records.join(runs.select("run_id", "experiment_id"), "run_id", "left")
            .select("experiment_id", "run_id", "key", "step", "value", "logged_at"))


def kv_map(col: str) -> Column:
    """Map from a key-value list where a repeated key keeps its last entry."""
    arr = F.filter(F.col(col), lambda e: e["key"].isNotNull())
    last_only = F.filter(arr, lambda e, i: ~F.exists(F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))),
                                                     lambda o: o["key"] == e["key"]))
    return F.map_from_entries(last_only)


def latest_metrics(records: DataFrame) -> DataFrame:
    """(run_id, key, step, value): the value at the greatest step with a value."""
    return (records.filter(F.col("value").isNotNull())
            .groupBy("run_id", "key")
            .agg(F.max_by(F.struct("step", "value"), "step").alias("m"))
            .select("run_id", "key", F.col("m.step").alias("step"), F.col("m.value").alias("value")))


def run_search(runs: DataFrame, records: DataFrame) -> DataFrame:
    """One row per run with params, tags and a map of latest metric values."""
    per_run = (latest_metrics(records).groupBy("run_id")
               .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value")))).alias("metrics")))
    empty = F.create_map().cast("map<string,double>")
    return (runs.join(per_run, "run_id", "left")
            .select("run_id", "experiment_id", "experiment_name", "status", "start_time", "end_time",
                    kv_map("params").alias("params"), kv_map("tags").alias("tags"),
                    F.coalesce(F.col("metrics"), empty).alias("metrics")))


def clean_metric_keys(search: DataFrame) -> DataFrame:
    """Final metrics under safe names: '(', ')' and '/' become '_', prefixed 'final_'."""
    return (search.select("run_id", F.explode("metrics").alias("key", "value"))
            .filter(F.col("value").isNotNull() & ~F.isnan("value"))
            .select("run_id", F.concat(F.lit("final_"), F.translate("key", "()/", "___")).alias("name"), "value"))


def early_stopping(records: DataFrame, key: str = "val_loss", patience: int = 3) -> DataFrame:
    """Where patience-based early stopping ends each run, its best epoch and reported loss.

    Epochs are the run's steps of ``key`` in ascending order.  An epoch improves
    if its loss is strictly below every earlier loss; training stops at the
    first epoch that closes ``patience`` epochs without improvement.  The
    reported loss is that of epoch ``epochs_run - patience`` when more than
    ``patience + 1`` epochs ran, else of the last epoch.

    A run may hold most rows of the log, so no task reads a run as a whole.  Rows
    are sorted over all tasks and written with the number of their slice; each
    slice is scanned by itself, and starts from the epoch count and the best
    epoch of the run's slices before it.
    """
    losses = (records.filter(F.col("key") == key)
              .repartitionByRange("run_id", "step")
              .select("run_id", "step", "value", F.spark_partition_id().alias("slice")))
    losses = S.materialize(records.sparkSession, losses, "epoch-losses")

    in_slice = Window.partitionBy("run_id", "slice").orderBy("step")
    epochs = losses.withColumn("epoch", F.row_number().over(in_slice).cast("long"))
    point = F.when(F.col("value").isNotNull(), F.struct("value", "epoch"))      # its minimum is the best, earliest epoch

    run = Window.partitionBy("run_id")
    before = run.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (epochs.groupBy("run_id", "slice").agg(F.count("*").alias("n"), F.min(point).alias("best"))
              .withColumn("skipped", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .withColumn("best", F.when(F.col("best").isNotNull(), F.struct(
                  F.col("best.value").alias("value"), (F.col("best.epoch") + F.col("skipped")).alias("epoch"))))
              .select("run_id", "slice", "skipped", F.min("best").over(before).alias("best_before"),
                      F.sum("n").over(run).alias("last")))

    scanned = (epochs.join(slices, ["run_id", "slice"])
               .withColumn("epoch", F.col("epoch") + F.col("skipped"))
               .withColumn("best", F.least("best_before", F.min(point).over(in_slice))))
    idle = F.col("epoch") - F.coalesce(F.col("best.epoch"), F.lit(0))
    state = F.struct("epoch", "value", "best")
    ends = scanned.groupBy("run_id").agg(
        F.min(F.when(idle >= patience, state)).alias("stopped"),
        F.max(F.when(F.col("epoch") == F.col("last"), state)).alias("ran_out"),
        F.max(F.when(F.col("epoch") == F.col("last") - patience, F.col("value"))).alias("late_value"))
    end = F.coalesce("stopped", "ran_out")
    # a run stops exactly ``patience`` epochs after its best one
    earlier = F.when(F.col("stopped").isNotNull(), F.col("stopped.best.value")).otherwise(F.col("late_value"))
    return ends.select(
        "run_id", end["epoch"].cast("int").alias("epochs_run"),
        end["best"]["epoch"].cast("int").alias("best_epoch"), end["best"]["value"].alias("best_loss"),
        F.when(end["epoch"] > patience + 1, earlier).otherwise(end["value"]).alias("reported_loss"))


def best_trial(search: DataFrame, metric: str = "val_rmse") -> DataFrame:
    """Per experiment: the run with the lowest ``metric`` (ties to the lower run_id)."""
    trials = search.filter(F.col("metrics")[metric].isNotNull()).select(
        "experiment_id", "run_id", F.col("metrics")[metric].alias("_m"), "params")
    agg = trials.groupBy("experiment_id").agg(
        F.count("*").alias("trials"),
        F.min_by(F.struct("run_id", "_m", "params"), F.struct("_m", "run_id")).alias("b"))
    number = lambda k: F.col("b.params")[k].try_cast("double")
    return agg.select("experiment_id", F.col("b.run_id").alias("best_run_id"), F.col("b._m").alias("best_val_rmse"),
                      "trials", number("learning_rate").alias("learning_rate"), number("momentum").alias("momentum"))


def detector_scores(search: DataFrame, name_prefix: str = "cells_detector") -> DataFrame:
    """Runs of detector experiments with score = first present of mAP50, precision, recall."""
    m = F.col("metrics")
    score = F.coalesce(*[m[k] for k in DETECTOR_SCORE_KEYS])
    key = F.coalesce(*[F.when(m[k].isNotNull(), F.lit(k)) for k in DETECTOR_SCORE_KEYS])
    return (search.filter(F.col("experiment_name").startswith(name_prefix))
            .select("experiment_id", "experiment_name", "run_id", "start_time",
                    score.alias("score"), key.alias("score_key"))
            .filter(F.col("score").isNotNull()))


def best_detector_run(search: DataFrame) -> DataFrame:
    """Winner per experiment: highest score, then latest start, then lowest run_id."""
    scored = detector_scores(search)
    order = F.struct(-F.col("score"), -F.unix_micros("start_time"), F.col("run_id"))
    return (scored.groupBy("experiment_id")
            .agg(F.min_by(F.struct("run_id", "score", "score_key", "experiment_name"), order).alias("w"))
            .select("experiment_id", F.col("w.run_id").alias("run_id"), F.col("w.score").alias("score"),
                    F.col("w.score_key").alias("score_key"), F.col("w.experiment_name").alias("experiment_name")))


def runs_with_weights(runs: DataFrame) -> DataFrame:
    """Runs with an artifact under 'model/' ending in 'best.pt' (smallest such path)."""
    hits = F.filter("artifact_paths", lambda p: p.startswith("model/") & p.endswith("best.pt"))
    return (runs.select("run_id", F.array_min(hits).alias("weights_path"))
            .filter(F.col("weights_path").isNotNull()))


def promotion_candidates(winners: DataFrame, weights: DataFrame, versions: DataFrame) -> DataFrame:
    """Next registry version for every winner that saved weights.

    ``versions`` is the whole registry (delivered and appended rows).  A winner
    already registered in stage Production keeps its version, so repeating a
    promotion adds nothing.
    """
    eligible = (winners.join(weights.select("run_id"), "run_id", "left_semi")
                .withColumn("name", F.concat(F.col("experiment_name"), F.lit("_model"))))
    top = versions.groupBy("name").agg(F.max("version").alias("_top"))
    done = (versions.filter(F.col("stage") == "Production")
            .groupBy("name", "run_id").agg(F.min("version").alias("_done")))
    desc = F.format_string("score %.4f (%s) from run %s", F.col("score"), F.col("score_key"), F.col("run_id"))
    return (eligible.join(top, "name", "left").join(done, ["name", "run_id"], "left")
            .select("name",
                    F.coalesce(F.col("_done"), F.coalesce(F.col("_top"), F.lit(0)) + 1).cast("bigint").alias("version"),
                    "run_id", F.lit("Production").alias("stage"), "score", desc.alias("description"),
                    F.col("_done").isNotNull().alias("already_registered")))
