"""A small regression network trained data-parallel on Spark partitions.

The network is inputs -> 64 -> 32 -> 1 with ReLU, inverted dropout after the
first layer and a mean-squared-error loss, trained by mini-batch SGD with
momentum.  MLlib has no neural regressor, so each epoch is one Spark job:

1. the rows are dealt over a stated number of workers, one partition each.  A
   worker takes the current parameters and momentum of every live trial (a few
   hundred KB, shipped with the task), runs SGD over its own rows and emits its
   new parameters, weighted by its row count;
2. a grouped sum adds them up by trial and position, and the averaged
   parameters come back to the driver (model-sized, not data-sized).

This is model averaging (McMahan et al. 2017), the same at every table size:
only ``workers`` decides how the work is split, and ``workers=1`` is serial SGD
whose momentum carries over between epochs.  A worker reads its rows as a
stream and shuffles them within windows of ``WINDOW`` rows, so its memory does
not grow with the table.  Many trials share every pass over the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIDDEN = (64, 32)
DROPOUT = 0.2
BATCH = 64
WINDOW = 65_536

#: Positions -2 and -1 hold a worker's row count and summed loss, those from 0 its weighted state.
_TRAIN_OUT = T.StructType([
    T.StructField("trial_id", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("total", T.DoubleType()),
])

_EVAL_OUT = T.StructType([
    T.StructField("trial_id", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("sse", T.DoubleType()),
])


def layer_shapes(d: int) -> list[tuple[int, int]]:
    sizes = [d, *HIDDEN, 1]
    return [(sizes[i], sizes[i + 1]) for i in range(len(sizes) - 1)]


def param_count(d: int) -> int:
    return sum(a * b + b for a, b in layer_shapes(d))


def init_params(d: int, seed: int, output_bias: float = 0.0) -> np.ndarray:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases, flattened.

    The output bias starts at ``output_bias`` (the training target mean), so
    an untrained network already predicts the mean.
    """
    rng = np.random.default_rng(seed)
    parts = []
    for fan_in, fan_out in layer_shapes(d):
        bound = 1.0 / math.sqrt(fan_in)
        parts.append(rng.uniform(-bound, bound, size=fan_in * fan_out))
        parts.append(rng.uniform(-bound, bound, size=fan_out))
    flat = np.concatenate(parts)
    flat[-1] = output_bias
    return flat


def unflatten(flat: np.ndarray, d: int) -> list[np.ndarray]:
    out, pos = [], 0
    for fan_in, fan_out in layer_shapes(d):
        out.append(flat[pos:pos + fan_in * fan_out].reshape(fan_in, fan_out))
        pos += fan_in * fan_out
        out.append(flat[pos:pos + fan_out])
        pos += fan_out
    return out


def forward(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Predictions in evaluation mode (no dropout)."""
    w1, b1, w2, b2, w3, b3 = params
    h1 = np.maximum(x @ w1 + b1, 0.0)
    h2 = np.maximum(h1 @ w2 + b2, 0.0)
    return (h2 @ w3 + b3)[:, 0]


def loss_and_grad(flat: np.ndarray, d: int, x: np.ndarray, y: np.ndarray,
                  keep: np.ndarray | None) -> tuple[float, np.ndarray]:
    """Mean squared error of one batch and its gradient, with a given dropout mask.

    ``keep`` is the 0/1 mask of first-layer units (None for no dropout); kept
    units are scaled by 1 / (1 - DROPOUT).
    """
    w1, b1, w2, b2, w3, b3 = unflatten(flat, d)
    z1 = x @ w1 + b1
    h1 = np.maximum(z1, 0.0)
    scale = np.ones_like(h1) if keep is None else keep / (1.0 - DROPOUT)
    h1d = h1 * scale
    z2 = h1d @ w2 + b2
    h2 = np.maximum(z2, 0.0)
    pred = (h2 @ w3 + b3)[:, 0]
    diff = pred - y
    loss = float(np.mean(diff * diff))
    dy = (2.0 / len(y)) * diff[:, None]
    g_w3 = h2.T @ dy
    g_b3 = dy.sum(axis=0)
    dz2 = (dy @ w3.T) * (z2 > 0)
    g_w2 = h1d.T @ dz2
    g_b2 = dz2.sum(axis=0)
    dz1 = (dz2 @ w2.T) * scale * (z1 > 0)
    g_w1 = x.T @ dz1
    g_b1 = dz1.sum(axis=0)
    grad = np.concatenate([g.ravel() for g in (g_w1, g_b1, g_w2, g_b2, g_w3, g_b3)])
    return loss, grad


@dataclass
class Trial:
    trial_id: int
    learning_rate: float
    momentum: float
    params: np.ndarray
    velocity: np.ndarray
    history: list[dict] = field(default_factory=list)
    best_val: float = math.inf
    best_epoch: int = 0
    best_params: np.ndarray | None = None
    since_best: int = 0
    stopped: bool = False
    failed: bool = False


def _windows(batches):
    """Features and targets of consecutive rows, ``WINDOW`` or a little more at a time."""
    held, rows = [], 0
    for frame in batches:
        held.append(frame)
        rows += len(frame)
        if rows >= WINDOW:
            yield pd.concat(held, ignore_index=True)
            held, rows = [], 0
    if rows:
        yield pd.concat(held, ignore_index=True)


def _train_partition(trials: list[tuple[int, float, float, np.ndarray]], d: int, epoch: int, seed: int):
    """Build the mapInPandas function of one epoch for the given live trials."""
    size = param_count(d)

    def run(batches):
        states = {t: [state[:size].copy(), state[size:].copy(), 0.0] for t, _, _, state in trials}
        rngs, n = {}, 0
        for frame in _windows(batches):
            x_all = np.stack(frame["features"].to_numpy()).astype(np.float64)
            y_all = frame["target"].to_numpy(dtype=np.float64)
            n += len(y_all)
            for trial_id, lr, mom, _ in trials:
                if trial_id not in rngs:      # the worker's first row tells its random numbers from other workers'
                    rngs[trial_id] = np.random.default_rng([seed, epoch, trial_id, int(frame["id"].iloc[0]) % 2**63])
                rng = rngs[trial_id]
                flat, vel, loss_sum = states[trial_id]
                order = rng.permutation(len(y_all))
                with np.errstate(all="ignore"):
                    for start in range(0, len(order), BATCH):
                        idx = order[start:start + BATCH]
                        keep = (rng.random((len(idx), HIDDEN[0])) >= DROPOUT).astype(np.float64)
                        loss, grad = loss_and_grad(flat, d, x_all[idx], y_all[idx], keep)
                        loss_sum += loss * len(idx)
                        vel = mom * vel + grad
                        flat = flat - lr * vel
                states[trial_id] = [flat, vel, loss_sum]
        if not n:
            return
        for trial_id, (flat, vel, loss_sum) in states.items():
            merged = np.concatenate([flat, vel]) * n
            if not (np.isfinite(merged).all() and np.isfinite(loss_sum)):
                # Arrow turns NaN into null, so a diverged state is flagged by an infinite loss
                loss_sum = math.inf
                merged = np.zeros_like(merged)
            yield pd.DataFrame({"trial_id": trial_id, "position": np.arange(-2, len(merged)),
                                "total": np.concatenate([[n, loss_sum], merged])})

    return run


def _eval_partition(trials: list[tuple[int, np.ndarray]], d: int):
    def run(batches):
        sums: dict[int, list] = {t: [0, 0.0] for t, _ in trials}
        for frame in batches:
            if frame.empty:
                continue
            x = np.stack(frame["features"].to_numpy()).astype(np.float64)
            y = frame["target"].to_numpy(dtype=np.float64)
            for trial_id, flat in trials:
                with np.errstate(all="ignore"):
                    pred = forward(unflatten(flat, d), x)
                sums[trial_id][0] += len(y)
                sums[trial_id][1] += float(np.sum((pred - y) ** 2))
        yield pd.DataFrame([(t, n, s) for t, (n, s) in sums.items()], columns=["trial_id", "n", "sse"])

    return run


def _average(states: DataFrame) -> dict[int, tuple[float, np.ndarray]]:
    """Mean loss and row-weighted average state of every trial over all workers."""
    summed = (states.groupBy("trial_id", "position").agg(F.sum("total").alias("total"))
              .toArrow().to_pandas().sort_values(["trial_id", "position"]))
    out = {}
    for trial_id, part in summed.groupby("trial_id"):
        n, loss_sum, *state = part["total"].to_numpy()
        out[int(trial_id)] = (float(loss_sum / n), np.asarray(state) / n)
    return out


def prepare_rows(rows: DataFrame, workers: int) -> DataFrame:
    """Deal (id, features, target) rows over ``workers`` partitions and cut their lineage.

    Rows go to workers by a hash of their id and lie there in an order that has
    nothing to do with it.  The result is checkpointed to the shared folder,
    since every epoch reads it again.
    """
    return (rows.select("id", "features", "target")
            .repartition(workers, "id")
            .sortWithinPartitions(F.xxhash64("id"), "id")
            .checkpoint())


def train(train_rows: DataFrame, val_rows: DataFrame, d: int, settings: list[tuple[float, float]],
          max_epochs: int, patience: int = 3, seed: int = 42, output_bias: float = 0.0) -> list[Trial]:
    """Train one network per (learning_rate, momentum) setting, all in the same passes.

    Each epoch ends with an evaluation pass on validation rows; a trial stops
    once ``patience`` epochs in a row bring no strict improvement of
    validation loss, and its best epoch's parameters are kept.  A trial whose
    loss stops being finite is marked failed.
    """
    size = param_count(d)
    trials = []
    for i, (lr, mom) in enumerate(settings):
        p = init_params(d, seed + i, output_bias)
        trials.append(Trial(i, float(lr), float(mom), p, np.zeros(size)))
    for epoch in range(1, max_epochs + 1):
        live = [t for t in trials if not (t.stopped or t.failed)]
        if not live:
            break
        packed = [(t.trial_id, t.learning_rate, t.momentum, np.concatenate([t.params, t.velocity])) for t in live]
        averaged = _average(train_rows.mapInPandas(_train_partition(packed, d, epoch, seed), _TRAIN_OUT))
        for t in live:
            loss, state = averaged.get(t.trial_id, (math.nan, np.full(2 * size, math.nan)))      # no rows at all
            t.params, t.velocity = state[:size], state[size:]
            t.history.append({"epoch": epoch, "train_loss": loss})
        evals = {r["trial_id"]: r for r in
                 val_rows.mapInPandas(_eval_partition([(t.trial_id, t.params) for t in live], d), _EVAL_OUT)
                 .groupBy("trial_id").agg(F.sum("n").alias("n"), F.sum("sse").alias("sse")).collect()}
        for t in live:
            r = evals.get(t.trial_id)
            val = r["sse"] / r["n"] if r is not None and r["n"] else math.nan
            h = t.history[-1]
            h["val_loss"] = val
            h["train_rmse"] = math.sqrt(h["train_loss"]) if math.isfinite(h["train_loss"]) and h["train_loss"] >= 0 else math.nan
            h["val_rmse"] = math.sqrt(val) if math.isfinite(val) and val >= 0 else math.nan
            if not (math.isfinite(val) and math.isfinite(h["train_loss"]) and np.isfinite(t.params).all()):
                t.failed = True
                continue
            if val < t.best_val:
                t.best_val, t.best_epoch, t.best_params, t.since_best = val, epoch, t.params.copy(), 0
            else:
                t.since_best += 1
                if t.since_best >= patience:
                    t.stopped = True
    return trials


def predict_frame(flat: np.ndarray, d: int, x: np.ndarray) -> np.ndarray:
    return forward(unflatten(flat, d), x)
