"""Releases through the run store, operating points, and feature files that keep every value."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import tracking
from tidemark.operators import vision as V
from tidemark.plans import learning, releases
from tidemark.sources import tables


def test_scores_come_from_the_registered_version(spark, sf001):
    out = releases.classifier_release(spark, sf001).toPandas()
    assert len(out) == out.row_id.nunique() == tables.read_table(spark, sf001, "toy_samples").count()
    (run, kind, accuracy), = set(zip(out.run_id, out.model_type, out.recorded_accuracy))
    test = out[out.split == "test"]
    assert (test.prediction == test.label).mean() == pytest.approx(accuracy)
    assert ((out.probability > 0.5) == (out.prediction == 1)).all()
    assert accuracy > test.label.value_counts(normalize=True).max()
    found = tracking.search_runs(spark, releases.EXPERIMENT).collect()
    assert {r.params["model_type"] for r in found} == {"random_forest", "logistic_regression"}
    assert accuracy == max(r.metrics["accuracy"] for r in found)
    versions = spark.read.parquet(f"{tracking._store(spark, 'model_versions')}").where(F.col("name") == releases.MODEL)
    assert versions.where(F.col("run_id") == run).count() == 1


def test_a_forest_wins_ties_and_unknown_versions_are_named(spark):
    runs = []
    for kind in ("logistic_regression", "random_forest"):
        runs.append(f"tie-{kind}")
        tracking.record_runs(spark, [dict(run_id=runs[-1], experiment_name=releases.EXPERIMENT, run_name=kind, status="FINISHED", params={"model_type": kind})],
                             [dict(run_id=runs[-1], key="accuracy", step=0, value=0.5)])
    assert releases.best_classifier(spark, runs) == ("tie-random_forest", "random_forest", 0.5)
    with pytest.raises(LookupError, match="no version 999"):
        tracking.registered_run(spark, releases.MODEL, 999)


def test_no_cut_beats_the_operating_point(spark):
    rng, detections, labels = random.Random(8), [], []
    for i in range(12):
        boxes = [(rng.randrange(2), rng.randrange(1, 9) / 10, rng.randrange(1, 9) / 10) for _ in range(rng.randrange(4))]
        labels.append((f"d/train/labels/{i}.txt", "".join(f"{c} {x} {y} 0.1 0.1\n" for c, x, y in boxes), None))
        for run in "ab":
            near = [(c, x + rng.choice([0, 0.01, 0.2]), y) for c, x, y in boxes for _ in range(rng.randrange(3))] + [(0, 0.5, 0.05)]
            detections += [(len(detections) + k, run, f"d/train/images/{i}.png", c, x, y, 0.1, 0.1, rng.randrange(20) / 20) for k, (c, x, y) in enumerate(near)]
    detections += [(9001, "a", "d/train/images/1.png", 0, 0.5, 0.5, 0.1, 0.1, math.nan), (9002, "only nan", "d/train/images/1.png", 0, 0.5, 0.5, 0.1, 0.1, math.nan),
                   (9003, "no truth", "x/train/images/1.png", 0, 0.5, 0.5, 0.1, 0.1, 0.4)]
    frame = spark.createDataFrame(detections + detections[:9], tables.SCHEMAS["detections"])
    boxes = V.parsed_boxes(spark.createDataFrame(labels, tables.SCHEMAS["label_files"]))
    points = {r.run_id: r for r in V.operating_points(frame, boxes).collect()}
    assert points.keys() == {"a", "b", "no truth"} and tuple(points["no truth"])[1:] == (0.4, 0.0, 0.0, 0.0, 1)
    hits = V.greedy_hits(V.best_truths(V.predictions(frame), V.truths(frame, boxes)), [0.5]).collect()
    truths = V.truths(frame, boxes).where("run_id = 'a'").count()
    for run in "ab":
        own = [(r.confidence, r.hit) for r in hits if r.run_id == run and r.confidence == r.confidence]
        f1 = {c: 2 * sum(h for d, h in own if d >= c) / (sum(d >= c for d, _ in own) + truths) for c, _ in own}
        cut = max(f1, key=lambda c: (f1[c], c))
        assert (points[run].confidence_cut, points[run].f1) == (cut, f1[cut])
        assert points[run].predictions == sum(d >= cut for d, _ in own)


def test_feature_files_keep_every_value(spark, tmp_path):
    parts = ["", " ", '"', "\\", ";", "\n", "\r\n", "\r", "a", "\\N", "null", "é", "#", "'"]
    texts = [None, *map("".join, itertools.product(parts, repeat=2))]
    numbers = [None, math.nan, math.inf, -0.0, 0.1 + 0.2, 5e-324, 1.7976931348623157e308]
    rows = [(i, *[numbers[(i + k) % len(numbers)] for k in range(11)], t, i) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, tables.SCHEMAS["wine_samples"]).repartition(3)
    folder = str(tmp_path)
    frame.write.parquet(f"{folder}/wine_samples.parquet")
    back = learning.feature_csv_round_trip(spark, folder)
    assert back.schema == frame.schema
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))
