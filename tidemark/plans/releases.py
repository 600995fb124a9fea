"""Release a classifier through the run store: train, record, choose, register, load and score."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import learning as L
from tidemark.operators import tracking as TR
from tidemark.plans import learning as LEARN
from tidemark.sources.tables import TOY_FEATURES, read_table

EXPERIMENT = "toy_classification"
MODEL = "toy-best-classifier"


def record_classifier(spark: SparkSession, source_dir: str, model_type: str) -> str:
    """Train a classifier and record it as a new run with its test metrics, model and scaler; return the run's id."""
    run = uuid.uuid4().hex
    model = LEARN.fit_classifier(spark, source_dir, model_type)
    model.write().save(f"{TR.artifact_dir(spark, run)}/model")
    LEARN.prepared(spark, source_dir, "toy")[1].write.parquet(f"{TR.artifact_dir(spark, run)}/scaler")
    found = L.binary_metrics(LEARN.classifier_predictions(spark, source_dir, model_type)).first()
    metrics = {"accuracy": found["accuracy"], "precision": found["precision"], "recall": found["recall"], "f1_score": found["f1"]}
    TR.record_runs(spark, [dict(run_id=run, experiment_name=EXPERIMENT, run_name=model_type, status="FINISHED", params={"model_type": model_type})],
                   [dict(run_id=run, key=k, step=0, value=v) for k, v in metrics.items()])
    return run


def best_classifier(spark: SparkSession, runs: list[str]) -> tuple[str, str, float]:
    """Run id, model type and accuracy of the most accurate of some recorded runs; a forest wins ties."""
    accuracy, kind = F.col("metrics")["accuracy"], F.col("params")["model_type"]
    found = TR.search_runs(spark, EXPERIMENT).where(F.col("run_id").isin(runs))
    return tuple(found.orderBy(accuracy.desc(), kind != "random_forest", "run_id").select("run_id", kind, accuracy).first())


def score_version(spark: SparkSession, name: str, version: int, samples: DataFrame) -> DataFrame:
    """Score raw ``samples`` by a registered model version and the scaler saved with it."""
    run = TR.registered_run(spark, name, version)
    kind = TR.recorded_runs(spark).where(F.col("run_id") == run).first().params["model_type"]
    model = LEARN.LOADERS[kind].load(f"{TR.artifact_dir(spark, run)}/model")
    scaler = spark.read.parquet(f"{TR.artifact_dir(spark, run)}/scaler")
    rows = samples.select(F.col("row_id").alias("id"), F.col("label").alias("target"), *TOY_FEATURES)
    return LEARN.scored(model, LEARN.with_vector(L.standardize(rows, scaler, TOY_FEATURES)))


def classifier_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Release the better of both classifiers and score every sample with the released version.

    Every call records two new runs and registers a new version. The choice and the
    scores use what was stored, never the models in memory.
    """
    runs = [record_classifier(spark, source_dir, kind) for kind in LEARN.CLASSIFIERS]
    run, kind, accuracy = best_classifier(spark, runs)
    registered = TR.register_version(spark, read_table(spark, source_dir, "model_versions"), MODEL, run, f"{kind} with accuracy {accuracy:.4f}")
    scores = score_version(spark, MODEL, registered.first().version, read_table(spark, source_dir, "toy_samples"))
    splits = LEARN.prepared(spark, source_dir, "toy")[0].select("id", "split")
    return scores.join(splits, "id").select(
        F.col("id").alias("row_id"), "split", F.col("label").cast("long").alias("label"), "prediction", "probability",
        F.lit(run).alias("run_id"), F.lit(kind).alias("model_type"), F.lit(accuracy).alias("recorded_accuracy"))
