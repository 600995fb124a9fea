"""Helpers for tasks: walk groups of rows one at a time, and keep costly objects from task to task."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa


def grouped(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield the rows of each key from batches that arrive sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(k) for k in keys]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in cols:
            v = c.to_numpy(zero_copy_only=False)
            change |= v[1:] != v[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            key = tuple(c[a].as_py() for c in cols)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def worker_memory(run: str) -> dict:
    """A dictionary that a Python worker keeps from task to task of one run, and drops when another begins.

    The package's functions travel with every task, so its module variables start
    afresh each time; a module that the worker itself holds doesn't.
    """
    held = vars(sys.modules.setdefault("tidemark_worker_memory", ModuleType("tidemark_worker_memory")))
    if held.get("run") != run:
        held.update(run=run, memory={})
    return held["memory"]
