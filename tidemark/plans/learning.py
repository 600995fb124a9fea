"""Tabular learning jobs: splits, scaling, classifiers and the wine-quality network.

Each job takes ``(spark, source_dir)``.  The split and standardized tables of
a delivery are published once under the shared folder and every model job
reads them, so the hash ranking and the moments are computed once.  Fitted
models are saved next to their scaler (the training moments) and reused by
later jobs of the same delivery and code version.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import session as S
from tidemark.operators import learning as L
from tidemark.operators import network as NET
from tidemark.operators import tracking as TR
from tidemark.sources.tables import TOY_FEATURES, WINE_FEATURES, read_feature_csv, read_table, table_path, write_feature_csv

SEED = 42
DATASETS = {
    # dataset: (table, id column, features, target, hold-outs, remainder)
    "toy": ("toy_samples", "row_id", TOY_FEATURES, "label", [("test", 0.2)], "train"),
    "wine": ("wine_samples", "sample_id", WINE_FEATURES, "quality", [("test", 0.25), ("val", 0.2)], "train"),
}
WORKERS = 2     # that share an epoch of network training; more suit a table of many millions of rows
MLP_LEARNING_RATE, MLP_MOMENTUM, MLP_EPOCHS = 0.01, 0.5, 10
SWEEP_TRIALS, SWEEP_EPOCHS = 15, 15
PATIENCE = 3


def _tag(source_dir: str, dataset: str) -> str:
    return S.source_tag(table_path(source_dir, DATASETS[dataset][0])) + S.code_tag()


def _split_rows(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    table, id_col, features, target, holdouts, rest = DATASETS[dataset]
    rows = read_table(spark, source_dir, table)
    if dataset == "wine":
        rows = L.drop_incomplete(rows, features)
    return L.exact_split(rows.select(id_col, *features, target), id_col, holdouts, rest, SEED)


def prepared(spark: SparkSession, source_dir: str, dataset: str) -> tuple[DataFrame, DataFrame]:
    """(standardized rows, one-row moments) of a dataset, published once per delivery.

    Rows: id, split, features array<double>, target double, plus the raw feature columns.
    """
    table, id_col, features, target, _, _ = DATASETS[dataset]
    tag = _tag(source_dir, dataset)
    base = f"{dataset}_prepared"
    rows_path = S.table_dir(spark, base + "_rows", tag)
    moments_path = S.table_dir(spark, base + "_moments", tag)
    if not (S.path_exists(spark, rows_path + "/_SUCCESS") and S.path_exists(spark, moments_path + "/_SUCCESS")):
        split = _split_rows(spark, source_dir, dataset).checkpoint()
        moments = L.training_moments(split, features)
        S.publish_once(spark, moments, base + "_moments", tag)
        moments = spark.read.parquet(moments_path)
        std = (L.standardize(split, moments, features)
               .select(F.col(id_col).cast("bigint").alias("id"), "split", "features",
                       F.col(target).cast("double").alias("target"), *features))
        S.publish_once(spark, std, base + "_rows", tag)
    return spark.read.parquet(rows_path), spark.read.parquet(moments_path)


# ---------------------------------------------------------------- splits and scaling


def train_valid_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [prepared(spark, source_dir, ds)[0].select(F.lit(ds).alias("dataset"), "id", "split")
             for ds in DATASETS]
    return parts[0].unionByName(parts[1])


def feature_moments(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = []
    for ds, (_, _, features, _, _, _) in DATASETS.items():
        moments = prepared(spark, source_dir, ds)[1]
        parts.append(L.moments_long(moments, features).select(F.lit(ds).alias("dataset"), "feature", "mean", "std"))
    return parts[0].unionByName(parts[1])


def standardized_features(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [prepared(spark, source_dir, ds)[0].select(F.lit(ds).alias("dataset"), "id", "split",
                                                        "features", "target")
             for ds in DATASETS]
    return parts[0].unionByName(parts[1])


def feature_csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the wine table as feature CSV files and return what they read back as."""
    path = f"{S.scratch_dir(spark, 'feature-csv')}/wine"
    write_feature_csv(read_table(spark, source_dir, "wine_samples"), path)
    return read_feature_csv(spark, path, "wine_samples")


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per label and their share of the table, with the feature count."""
    toy = read_table(spark, source_dir, "toy_samples")
    counts = toy.groupBy("label").agg(F.count("*").alias("row_count"))
    total = counts.agg(F.sum("row_count").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))  # one-row total
            .select("label", "row_count", (F.col("row_count") / F.col("_total")).alias("fraction"),
                    F.lit(len(TOY_FEATURES)).cast("int").alias("features")))


# ---------------------------------------------------------------- classifiers

LOADERS = {"random_forest": RandomForestClassificationModel, "logistic_regression": LogisticRegressionModel}
CLASSIFIERS = list(LOADERS)


def with_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn("vec", array_to_vector("features")).withColumn("label", F.col("target"))


def _model_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    return S.table_dir(spark, f"models/{name}", _tag(source_dir, "toy" if name in CLASSIFIERS else "wine"))


def scored(model, rows: DataFrame) -> DataFrame:
    prob = vector_to_array(F.col("probability"))[1]
    return (model.transform(rows).select("id", F.col("target").cast("int").alias("label"),
                                         prob.alias("probability"))
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int")))


def fit_classifier(spark: SparkSession, source_dir: str, name: str):
    """Fit (or reuse) a toy classifier saved with its scaler; return the loaded model.

    A freshly fitted model is saved, loaded back and must score the test rows
    exactly as before saving.
    """
    rows, moments = prepared(spark, source_dir, "toy")
    folder = _model_dir(spark, source_dir, name)
    loader = LOADERS[name]
    if S.path_exists(spark, folder + "/scaler/_SUCCESS"):
        return loader.load(folder + "/model")
    train = with_vector(rows.filter(F.col("split") == "train"))
    test = with_vector(rows.filter(F.col("split") == "test"))
    if name == "random_forest":
        est = RandomForestClassifier(featuresCol="vec", labelCol="label", numTrees=100, seed=SEED,
                                     maxDepth=12, featureSubsetStrategy="sqrt")
    else:
        n_train = train.count()
        # sklearn's C = 1 on the summed log-loss equals regParam = 1 / n on Spark's mean log-loss
        est = LogisticRegression(featuresCol="vec", labelCol="label", regParam=1.0 / max(n_train, 1),
                                 elasticNetParam=0.0, standardization=False, maxIter=200, tol=1e-8)
    model = est.fit(train)
    model.write().overwrite().save(folder + "/model")
    loaded = loader.load(folder + "/model")
    before = scored(model, test).select("id", F.col("prediction").alias("p0"))
    after = scored(loaded, test).select("id", F.col("prediction").alias("p1"))
    differ = before.join(after, "id", "full").filter(~F.col("p0").eqNullSafe(F.col("p1"))).count()
    if differ:
        raise RuntimeError(f"{name}: reloaded model changes {differ} predictions")
    moments.write.mode("overwrite").parquet(folder + "/scaler")
    return loaded


def classifier_predictions(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    rows, _ = prepared(spark, source_dir, "toy")
    model = fit_classifier(spark, source_dir, name)
    return scored(model, with_vector(rows.filter(F.col("split") == "test")))


def train_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    return classifier_predictions(spark, source_dir, "random_forest").select("id", "prediction", "probability")


def train_logistic_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return classifier_predictions(spark, source_dir, "logistic_regression").select("id", "prediction", "probability")


def _all_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [classifier_predictions(spark, source_dir, m).withColumn("model", F.lit(m)) for m in CLASSIFIERS]
    return parts[0].unionByName(parts[1])


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.confusion_counts(_all_predictions(spark, source_dir), ["model"], [0, 1])


def classifier_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metrics of both classifiers, the winner by accuracy (random forest on ties).

    Both runs are recorded with their parameters and metrics, and the winner
    is registered as the next version of the toy classifier.
    """
    metrics = L.binary_metrics(_all_predictions(spark, source_dir), by=["model"])
    rows = {r["model"]: r for r in metrics.collect()}  # one row per model
    rf, lr = rows["random_forest"], rows["logistic_regression"]
    best = "random_forest" if rf["accuracy"] >= lr["accuracy"] else "logistic_regression"
    tag = _tag(source_dir, "toy")
    params = {"random_forest": {"n_estimators": 100, "random_state": SEED},
              "logistic_regression": {"C": 1.0, "penalty": "l2"}}
    runs, logged = [], []
    for m in CLASSIFIERS:
        rid = TR.run_id("toy_classifiers", m, tag)
        runs.append(dict(run_id=rid, experiment_name="toy_classifiers", run_name=m, status="FINISHED",
                         params=params[m]))
        logged += [dict(run_id=rid, key=k, step=0, value=rows[m][k])
                   for k in ("accuracy", "precision", "recall", "f1")]
    TR.record_runs(spark, runs, logged)
    TR.register_version(spark, read_table(spark, source_dir, "model_versions"), "toy_classifier",
                        TR.run_id("toy_classifiers", best, tag),
                        f"{best} with accuracy {rows[best]['accuracy']:.4f}")
    return metrics.select("model", "accuracy", "precision", "recall", "f1",
                          (F.col("model") == F.lit(best)).alias("is_best"))


# ---------------------------------------------------------------- wine network

_HISTORY_SCHEMA = T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("train_loss", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("train_rmse", T.DoubleType()),
    T.StructField("val_rmse", T.DoubleType()),
])

_MODEL_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("inputs", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("momentum", T.DoubleType()),
    T.StructField("best_epoch", T.IntegerType()),
    T.StructField("params", T.ArrayType(T.DoubleType())),
])


def _wine_training(spark: SparkSession, source_dir: str, settings: list[tuple[float, float]], epochs: int,
                   workers: int):
    rows, _ = prepared(spark, source_dir, "wine")
    train_rows = NET.prepare_rows(rows.filter(F.col("split") == "train"), workers)
    val_rows = NET.prepare_rows(rows.filter(F.col("split") == "val"), workers)
    bias = train_rows.agg(F.avg("target")).first()[0] or 0.0
    return NET.train(train_rows, val_rows, len(WINE_FEATURES), settings, epochs, PATIENCE, SEED, bias)


def _save_network(spark: SparkSession, folder: str, name: str, trial: NET.Trial, moments: DataFrame) -> None:
    row = (name, len(WINE_FEATURES), trial.learning_rate, trial.momentum, trial.best_epoch,
           trial.best_params.tolist())
    spark.createDataFrame([row], _MODEL_SCHEMA).write.mode("overwrite").parquet(folder + "/model")
    moments.write.mode("overwrite").parquet(folder + "/scaler")


def _history_metrics(rid: str, trial: NET.Trial) -> list[dict]:
    return [dict(run_id=rid, key=k, step=h["epoch"], value=h[k])
            for h in trial.history for k in ("train_loss", "val_loss", "train_rmse", "val_rmse")]


def train_mlp_regressor(spark: SparkSession, source_dir: str, workers: int = WORKERS) -> DataFrame:
    """Per-epoch history of the wine network at learning rate 0.01 and momentum 0.5."""
    folder = _model_dir(spark, source_dir, f"wine_network_{workers}")
    history_path = folder + "/history"
    if not S.path_exists(spark, folder + "/scaler/_SUCCESS"):
        trial = _wine_training(spark, source_dir, [(MLP_LEARNING_RATE, MLP_MOMENTUM)], MLP_EPOCHS, workers)[0]
        if trial.best_params is None:
            raise RuntimeError("wine network diverged in its first epoch")
        hist = [(h["epoch"], h["train_loss"], h["val_loss"], h["train_rmse"], h["val_rmse"]) for h in trial.history]
        spark.createDataFrame(hist, _HISTORY_SCHEMA).write.mode("overwrite").parquet(history_path)
        rid = TR.run_id("wine_regression", "mlp", _tag(source_dir, "wine"))
        TR.record_runs(spark, [dict(run_id=rid, experiment_name="wine_regression", run_name="mlp",
                                    status="FINISHED",
                                    params={"learning_rate": MLP_LEARNING_RATE, "momentum": MLP_MOMENTUM,
                                            "epochs": MLP_EPOCHS, "batch_size": NET.BATCH})],
                       _history_metrics(rid, trial))
        _save_network(spark, folder, "wine_network", trial, prepared(spark, source_dir, "wine")[1])
    return spark.read.schema(_HISTORY_SCHEMA).parquet(history_path)


_TRIAL_SCHEMA = T.StructType([
    T.StructField("trial_id", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("momentum", T.DoubleType()),
    T.StructField("epochs_run", T.IntegerType()),
    T.StructField("best_val_rmse", T.DoubleType()),
    T.StructField("is_best", T.BooleanType()),
])


def sweep_settings(trials: int = SWEEP_TRIALS, seed: int = SEED) -> list[tuple[float, float]]:
    """Seeded random search: learning rate log-uniform in [1e-5, 1e-1], momentum uniform in [0, 0.9]."""
    rng = np.random.default_rng(seed)
    lrs = np.exp(rng.uniform(math.log(1e-5), math.log(1e-1), size=trials))
    moms = rng.uniform(0.0, 0.9, size=trials)
    return [(float(a), float(b)) for a, b in zip(lrs, moms)]


def hyperparameter_sweep(spark: SparkSession, source_dir: str, workers: int = WORKERS) -> DataFrame:
    """15 trials trained together; one row per trial, the lowest validation RMSE wins."""
    folder = _model_dir(spark, source_dir, f"wine_sweep_{workers}")
    trials_path = folder + "/trials"
    if not S.path_exists(spark, folder + "/scaler/_SUCCESS"):
        trials = _wine_training(spark, source_dir, sweep_settings(), SWEEP_EPOCHS, workers)
        ok = [t for t in trials if not t.failed and t.best_params is not None]
        if not ok:
            raise RuntimeError("every sweep trial failed")
        best = min(ok, key=lambda t: (t.best_val, t.trial_id))
        rows = [(t.trial_id, t.learning_rate, t.momentum, len(t.history),
                 None if (t.failed or t.best_params is None) else math.sqrt(t.best_val), t is best)
                for t in trials]
        spark.createDataFrame(rows, _TRIAL_SCHEMA).write.mode("overwrite").parquet(trials_path)
        tag = _tag(source_dir, "wine")
        parent = TR.run_id("wine_sweep", "sweep", tag)
        runs = [dict(run_id=parent, experiment_name="wine_sweep", run_name="sweep", status="FINISHED",
                     params={"trials": SWEEP_TRIALS, "max_epochs": SWEEP_EPOCHS})]
        logged = []
        for t in trials:
            rid = TR.run_id("wine_sweep", f"trial_{t.trial_id}", tag)
            runs.append(dict(run_id=rid, experiment_name="wine_sweep", parent_run_id=parent,
                             run_name=f"trial_{t.trial_id}", status="FAILED" if t.failed else "FINISHED",
                             params={"learning_rate": t.learning_rate, "momentum": t.momentum}))
            logged += _history_metrics(rid, t)
        TR.record_runs(spark, runs, logged)
        _save_network(spark, folder, "wine_sweep_best", best, prepared(spark, source_dir, "wine")[1])
    return spark.read.schema(_TRIAL_SCHEMA).parquet(trials_path)


def load_network(spark: SparkSession, source_dir: str, workers: int = WORKERS) -> tuple[dict, DataFrame]:
    """The sweep's winning network (parameters on the driver, model-sized) and its scaler."""
    folder = _model_dir(spark, source_dir, f"wine_sweep_{workers}")
    if not S.path_exists(spark, folder + "/scaler/_SUCCESS"):
        hyperparameter_sweep(spark, source_dir, workers)
    model = spark.read.schema(_MODEL_SCHEMA).parquet(folder + "/model").first().asDict()
    return model, spark.read.parquet(folder + "/scaler")


def score_quality(raw: DataFrame, model: dict, moments: DataFrame, features: list[str]) -> DataFrame:
    """Predicted quality of raw wine rows; null where a feature is missing.

    Features are scaled with the saved moments inside the same projection, and
    the network runs on Arrow batches with its parameters shipped in the task.
    """
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    scaled = L.standardize(raw.select("sample_id", *features), moments, features)
    flat = np.asarray(model["params"], dtype=np.float64)
    d = int(model["inputs"])

    def run(batches):
        for frame in batches:
            x = np.stack(frame["features"].to_numpy()) if len(frame) else np.zeros((0, d))
            pred = NET.predict_frame(flat, d, x.astype(np.float64))
            yield pd.DataFrame({"sample_id": frame["sample_id"], "predicted_quality": pred})

    ok = scaled.filter(complete)
    scored = ok.select("sample_id", "features").mapInPandas(run, "sample_id bigint, predicted_quality double")
    missing = scaled.filter(~complete).select("sample_id", F.lit(None).cast("double").alias("predicted_quality"))
    return scored.unionByName(missing)


def batch_predict_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    model, moments = load_network(spark, source_dir)
    return score_quality(read_table(spark, source_dir, "wine_samples"), model, moments, WINE_FEATURES)


def regression_holdout_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    preds = batch_predict_quality(spark, source_dir)
    rows, _ = prepared(spark, source_dir, "wine")
    held = rows.filter(F.col("split").isin("val", "test")).select(F.col("id").alias("sample_id"), "split", "target")
    return L.regression_metrics(held.join(preds, "sample_id"), "target", "predicted_quality", ["split"])


# ---------------------------------------------------------------- synthetic data


def synthetic_classification(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """A seeded two-class table with one row per row id of the classifier table.

    Three informative features are drawn around class centroids at the
    corners of a cube, the fourth is a fixed linear mix of them, the fifth is
    noise.  Normals come from hashed (seed, row, column) values through the
    Box-Muller transform, so every row is computed independently in parallel
    and the table does not depend on partitioning.
    """

    def uniform(col: int) -> Column:
        h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(col))
        return (F.pmod(h, F.lit(2**52)).cast("double") + 0.5) / F.lit(float(2**52))

    def normal(col: int) -> Column:
        return F.sqrt(-2.0 * F.log(uniform(2 * col))) * F.cos(2.0 * math.pi * uniform(2 * col + 1))

    label = (uniform(99) < 0.5).cast("bigint")
    sign = F.when(F.col("label") == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    base = (read_table(spark, source_dir, "toy_samples").select(F.col("row_id").alias("id"))
            .withColumn("label", label))
    informative = [sign * F.lit(1.0) + normal(i) for i in range(3)]
    df = base.select("id", "label", *[c.alias(f"feature_{i}") for i, c in enumerate(informative)],
                     normal(3).alias("feature_4"))
    return df.select(F.col("id").alias("row_id"), "feature_0", "feature_1", "feature_2",
                     (0.5 * F.col("feature_0") - 0.3 * F.col("feature_1") + 0.2 * F.col("feature_2")).alias("feature_3"),
                     "feature_4", "label")
