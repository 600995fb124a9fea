"""Early stopping over runs that are split between tasks, against a plain loop."""

import random

import pytest

from tidemark.operators.experiments import early_stopping


def _by_hand(losses, patience=3):
    best, best_epoch, stop = None, 0, len(losses)
    for epoch, loss in enumerate(losses, 1):
        if loss is not None and (best is None or loss < best):
            best, best_epoch = loss, epoch
        if epoch - best_epoch >= patience:
            stop = epoch
            break
    reported = losses[(stop - patience if stop > patience + 1 else stop) - 1]
    return stop, best_epoch or None, best, reported


def _result(spark, runs):
    rows = [(run, "val_loss", 7 * i - 20, loss) for run, losses in runs.items() for i, loss in enumerate(losses)]
    rows += [("other", "train_loss", 1, 0.5)]
    log = spark.createDataFrame(rows, "run_id string, key string, step bigint, value double")
    return {r["run_id"]: tuple(r)[1:] for r in early_stopping(log).collect()}


def test_worked_examples(spark):
    assert _result(spark, {"a": [5.0, 4.0, 3.0, 3.5, 3.2, 3.1, 1.0], "b": [1.0, 2.0, 3.0, 4.0, 0.5]}) == {
        "a": (6, 3, 3.0, 3.0), "b": (4, 1, 1.0, 4.0)}


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_one_large_run_among_small_ones(spark, coalesce):
    rng = random.Random(5)
    runs = {f"run{i}": [rng.choice([None, 1.0, 2.0, 3.0, 4.0, 5.0]) for _ in range(rng.randint(1, 9))] for i in range(60)}
    runs["falling"] = [1000.0 - i + rng.choice([0, 2]) for i in range(900)]        # ends without a stop
    runs["late"] = [1000.0 - i for i in range(700)] + [400.0] * 200               # stops in the middle of a slice
    runs["silent"] = [None] * 6
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        assert _result(spark, runs) == {run: _by_hand(losses) for run, losses in runs.items()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def test_empty_log(spark):
    assert _result(spark, {}) == {}
