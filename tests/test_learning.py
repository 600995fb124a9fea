"""Exact splits, scaling, classification metrics and the network, against direct computations."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import learning as L
from tidemark.operators import network as NET
from tidemark.plans import learning


def _brute_split(ids, fractions, rest, seed=42):
    order = sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))
    n, left, pos, out = len(order), len(order), 0, {}
    for name, frac in fractions:
        size = math.ceil(frac * left)
        for i in order[pos:pos + size]:
            out[i] = name
        pos += size
        left -= size
    for i in order[pos:]:
        out[i] = rest
    return out


@pytest.mark.parametrize("n", [1, 7, 250, 1013])
def test_exact_split_matches_hash_order_and_sizes(spark, n):
    ids = list(range(3, 3 + n))
    df = spark.createDataFrame([(i,) for i in ids], "sample_id bigint")
    got = {r["sample_id"]: r["split"] for r in
           L.exact_split(df, "sample_id", [("test", 0.25), ("val", 0.2)], "train").collect()}
    assert got == _brute_split(ids, [("test", 0.25), ("val", 0.2)], "train")


def test_exact_split_ignores_partitioning(spark):
    df = spark.createDataFrame([(i,) for i in range(500)], "row_id bigint")
    a = L.exact_split(df.repartition(1), "row_id", [("test", 0.2)], "train")
    b = L.exact_split(df.repartition(13, "row_id"), "row_id", [("test", 0.2)], "train")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.filter("split = 'test'").count() == 100


def test_moments_use_training_rows_only_and_scale_to_unit(spark):
    rows = [(i, float(i), 5.0, "train") for i in range(10)] + [(100 + i, 1e6, 9.0, "test") for i in range(5)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, split string")
    moments = L.training_moments(df, ["a", "b"])
    m = moments.first()
    assert m["a__mean"] == pytest.approx(4.5) and m["a__std"] == pytest.approx(np.std(np.arange(10)))
    assert m["b__std"] == 0.0
    scaled = L.standardize(df, moments, ["a", "b"]).filter("split = 'train'")
    feats = np.array([r["features"] for r in scaled.collect()])
    assert feats[:, 0].mean() == pytest.approx(0.0, abs=1e-12)
    assert feats[:, 0].std() == pytest.approx(1.0)
    assert (feats[:, 1] == 0.0).all()  # constant column scales to 0


def test_confusion_and_metrics_of_worked_example(spark):
    labels, preds = [1, 1, 1, 0, 0], [1, 0, 0, 1, 0]
    df = spark.createDataFrame([("m", y, p) for y, p in zip(labels, preds)], "model string, label int, prediction int")
    cells = {(r["actual"], r["predicted"]): r["row_count"]
             for r in L.confusion_counts(df, ["model"], [0, 1]).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 2, (1, 1): 1}
    m = L.binary_metrics(df, by=["model"]).first()
    assert m["accuracy"] == pytest.approx(0.4)
    assert m["precision"] == pytest.approx(0.5) and m["recall"] == pytest.approx(1 / 3)
    assert m["f1"] == pytest.approx(2 * 0.5 * (1 / 3) / (0.5 + 1 / 3))


def test_metrics_are_zero_when_undefined(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    m = L.binary_metrics(df).first()
    assert (m["precision"], m["recall"], m["f1"], m["accuracy"]) == (0.0, 0.0, 0.0, 1.0)


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    d = 4
    flat = NET.init_params(d, seed=3, output_bias=0.3)
    x, y = rng.normal(size=(9, d)), rng.normal(size=9)
    keep = (rng.random((9, NET.HIDDEN[0])) >= NET.DROPOUT).astype(float)
    _, grad = NET.loss_and_grad(flat, d, x, y, keep)
    eps = 1e-6
    for idx in rng.choice(len(flat), size=40, replace=False):
        up, down = flat.copy(), flat.copy()
        up[idx] += eps
        down[idx] -= eps
        num = (NET.loss_and_grad(up, d, x, y, keep)[0] - NET.loss_and_grad(down, d, x, y, keep)[0]) / (2 * eps)
        assert grad[idx] == pytest.approx(num, rel=1e-4, abs=1e-7)


def test_network_beats_the_mean_on_held_out_rows(spark):
    rng = np.random.default_rng(1)
    n, d = 1200, 3
    x = rng.normal(size=(n, d))
    y = 2.0 * x[:, 0] - x[:, 1] + 0.5 * np.maximum(x[:, 2], 0) + rng.normal(scale=0.3, size=n) + 5.0
    rows = [(i, x[i].tolist(), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, features array<double>, target double")
    train = NET.prepare_rows(df.filter("id < 900"), workers=4)
    val = NET.prepare_rows(df.filter("id >= 900"), workers=2)
    trial = NET.train(train, val, d, [(0.01, 0.5)], max_epochs=8, patience=3,
                      output_bias=float(y[:900].mean()))[0]
    assert not trial.failed and trial.best_params is not None
    assert math.sqrt(trial.best_val) < y[900:].std()
    assert 1 <= len(trial.history) <= 8


def test_overflowing_trial_is_marked_failed_and_others_go_on(spark):
    # targets near the float limit make the squared error overflow for a step that overshoots
    rows = [(i, [float(i % 7), 1.0], 1e150 if i % 2 else -1e150) for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, features array<double>, target double")
    prepared = NET.prepare_rows(df, workers=1)
    trials = NET.train(prepared, prepared, 2, [(1.0, 0.9), (0.0, 0.0)], max_epochs=3)
    assert trials[0].failed and trials[0].best_params is None
    assert not trials[1].failed  # a still learning rate keeps the loss finite (about 1e300)
    rows = [(i, [float(i % 7), 1.0], float(i % 5)) for i in range(200)]
    ok = NET.prepare_rows(spark.createDataFrame(rows, "id bigint, features array<double>, target double"), workers=1)
    healthy = NET.train(ok, ok, 2, [(0.001, 0.0)], max_epochs=2)[0]
    assert not healthy.failed and len(healthy.history) == 2


def test_worker_shuffles_in_windows_and_reads_every_row(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(NET, "WINDOW", 100)

    def note(flat, d, x, y, keep):
        seen.extend(y)
        return 1.0, np.zeros_like(flat)

    monkeypatch.setattr(NET, "loss_and_grad", note)
    frames = [pd.DataFrame({"id": range(a, a + 30), "features": [[1.0]] * 30, "target": np.arange(a, a + 30.0)})
              for a in range(0, 300, 30)]
    state = np.zeros(2 * NET.param_count(1))
    out = pd.concat(NET._train_partition([(0, 0.1, 0.5, state)], 1, 1, 42)(iter(frames)))
    assert sorted(seen) == list(range(300)) and max(seen[:120]) < 120
    assert out.set_index("position")["total"].loc[[-2, -1]].tolist() == [300.0, 300.0]


def test_training_without_rows_fails_the_trial(spark):
    none = NET.prepare_rows(spark.createDataFrame([], "id bigint, features array<double>, target double"), workers=2)
    assert NET.train(none, none, 2, [(0.01, 0.5)], max_epochs=2)[0].failed


@pytest.mark.parametrize("workers", [1, 4])
def test_wine_network_beats_the_mean_whatever_the_workers(spark, data_root, workers):
    source_dir = f"{data_root}/sf0.1"
    history = learning.train_mlp_regressor(spark, source_dir, workers).toPandas()
    deviation = (learning.prepared(spark, source_dir, "wine")[0].filter("split = 'val'")
                 .agg(F.stddev_pop("target")).first()[0])
    assert history["val_rmse"].min() < 0.8 * deviation
