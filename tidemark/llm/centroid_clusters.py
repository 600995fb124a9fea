"""Exact k-means over integer vectors whose components are dealt over shards.

A shard is a block of columns. A task holds one block of some vectors and the
matching slice of the centroids, and computes that block's share of every squared
distance. The shares are added per run of vectors, where the nearest centroid is
chosen; each shard then moves its own slice to the mean of the vectors assigned.
All arithmetic is on 64-bit integers, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import materialize

#: Components of a shard, and vectors whose distances travel as one row.
BLOCK_WIDTH = 32
RUN_VECTORS = 4096
#: Largest absolute component; 64 squared differences then fit 64 bits.
LARGEST = 1 << 27


def scaled_vectors(embeddings: DataFrame, dimensions: int = 64, scale: int = 1024) -> DataFrame:
    """Return ``vec_id, cells`` with every component x of ``embedding`` as the integer floor(scale * x).

    Vectors that are null, of another length, or have a null, non-finite or huge
    component (beyond ``LARGEST`` after scaling) are left out.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) <= F.lit(LARGEST / scale), F.lit(False)))
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("int"))
    return embeddings.where((F.size("embedding") == dimensions) & sound).select("vec_id", cells.alias("cells"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ``seed:vec_id`` has the smallest sha256; vectors of one id go by their components."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "cells").limit(k).select("cells").collect()
    return np.array([r.cells for r in rows], np.int64)


def _pack(width: int) -> Callable:
    """Cut vectors into runs, and each run into blocks of ``width`` columns; the first block carries the ids."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a in range(0, batch.num_rows, RUN_VECTORS):
                part = batch.slice(a, RUN_VECTORS)
                cells = part.column("cells").flatten().to_numpy().reshape(part.num_rows, -1)
                for block, c in enumerate(range(0, cells.shape[1], width)):
                    ids = None if block else part.column("vec_id").to_pylist()
                    yield pa.RecordBatch.from_pylist([{"run": run, "block": block, "n": part.num_rows, "ids": ids,
                                                       "cells": cells[:, c:c + width].astype(np.int32).tobytes()}], _PACKED)
                run += 1
    return pack


_PACKED = pa.schema([("run", pa.int64()), ("block", pa.int32()), ("n", pa.int32()), ("ids", pa.list_(pa.int64())), ("cells", pa.binary())])


def _partial_distances(centroids: np.ndarray, width: int) -> Callable:
    """Add to each row its block's share of the squared distances to every centroid, from the block's slice alone."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = []
            for block, n, cells in zip(*(batch.column(c).to_pylist() for c in ("block", "n", "cells"))):
                x = np.frombuffer(cells, np.int32).reshape(n, -1).astype(np.int64)
                share = np.empty((n, len(centroids)), np.int64)
                for j, own in enumerate(centroids[:, block * width:(block + 1) * width]):
                    gap = x - own
                    np.einsum("ij,ij->i", gap, gap, out=share[:, j])
                shares.append((share.astype(np.uint32) if share.max() < 1 << 32 else share).tobytes())
            kept = [c for c in batch.schema.names if c not in ("block", "cells")]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(shares, pa.binary())], [*kept, "share"])
    return measure


def _add_shares(rows: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (the least number of equals) and squared distance of the vectors of one run."""
    n = rows.column("n")[0].as_py()
    total = np.zeros((n, k), np.int64)
    for share in rows.column("share").to_pylist():
        total += np.frombuffer(share, np.uint32 if len(share) == 4 * n * k else np.int64).reshape(n, k)
    nearest = total.argmin(1)
    return nearest, total[np.arange(n), nearest]


def _assign(k: int, blocks: int) -> Callable:
    """One row per run and shard with the centroid number of each vector."""
    def assign(rows: pa.Table) -> pa.Table:
        nearest = _add_shares(rows, k)[0].astype(np.min_scalar_type(k)).tobytes()
        return pa.table({"run": pa.array([rows.column("run")[0].as_py()] * blocks, pa.int64()),
                         "block": pa.array(range(blocks), pa.int32()), "nearest": pa.array([nearest] * blocks, pa.binary())})
    return assign


def _slice_sums(k: int) -> Callable:
    """Sum and count of each centroid's vectors, per shard, over all runs of a task."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, n, cells, nearest in zip(*(batch.column(c).to_pylist() for c in ("block", "n", "cells", "nearest"))):
                x = np.frombuffer(cells, np.int32).reshape(n, -1)
                number = np.frombuffer(nearest, np.min_scalar_type(k))
                own = sums.setdefault(block, np.zeros((k, x.shape[1] + 1), np.int64))
                for j in np.unique(number):
                    chosen = x[number == j]
                    own[j, :-1] += chosen.sum(0, dtype=np.int64)
                    own[j, -1] += len(chosen)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["block", "sums"])
    return add


def _move(centroids: np.ndarray, width: int) -> Callable:
    """New slice of one shard: the floor of each mean; a centroid without vectors stays."""
    def move(rows: pa.Table) -> pa.Table:
        block = rows.column("block")[0].as_py()
        own = centroids[:, block * width:(block + 1) * width].copy()
        total = sum(np.frombuffer(s, np.int64).reshape(len(own), -1) for s in rows.column("sums").to_pylist())
        used = total[:, -1] > 0
        own[used] = total[used, :-1] // total[used, -1:]
        return pa.table({"block": pa.array([block], pa.int32()), "part": pa.array([own.tobytes()], pa.binary())})
    return move


def _label(k: int) -> Callable:
    def label(rows: pa.Table) -> pa.Table:
        nearest, distance = _add_shares(rows, k)
        ids = next(i for i in rows.column("ids").to_pylist() if i is not None)
        return pa.table({"vec_id": pa.array(ids, pa.int64()), "cluster": nearest.astype(np.int32), "distance": distance})
    return label


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, width: int = BLOCK_WIDTH) -> DataFrame:
    """Assign every row of ``vectors(vec_id, cells array<int>)`` to one of ``k`` centroids.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (its sums over the cluster and over all) and ``centroid_sha256``.
    All vectors must have the same length and components up to ``LARGEST``.
    Centroids start by :func:`first_centroids` and move ``rounds`` times to the
    floor of their vectors' mean. Ties go to the smaller number; repeated rows all
    count. With fewer than ``k`` vectors there are as many centroids as vectors,
    and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = materialize(spark, vectors.select("vec_id", "cells"), "vectors")
    centroids = first_centroids(vectors, k, seed)
    k = len(centroids)
    if not k:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    blocks = -(-centroids.shape[1] // width)
    packed = materialize(spark, vectors.mapInArrow(_pack(width), "run long, block int, n int, ids array<long>, cells binary"), "vector-blocks")
    # every round reads the blocks twice and joins them to assignments: dealt once, they stay in place
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + packed.count() // 16)
    dealt = packed.repartition(parts, "run", "block").persist(StorageLevel.DISK_ONLY)
    bare = dealt.drop("ids")
    for _ in range(rounds):
        shares = bare.mapInArrow(_partial_distances(centroids, width), "run long, n int, share binary")
        nearest = shares.groupBy("run").applyInArrow(_assign(k, blocks), "run long, block int, nearest binary")
        sums = bare.join(nearest, ["run", "block"]).mapInArrow(_slice_sums(k), "block int, sums binary")
        moved = sums.groupBy("block").applyInArrow(_move(centroids, width), "block int, part binary").collect()
        centroids = np.hstack([np.frombuffer(r.part, np.int64).reshape(k, -1) for r in sorted(moved)])
    shares = dealt.mapInArrow(_partial_distances(centroids, width), "run long, n int, ids array<long>, share binary")
    labelled = materialize(spark, shares.groupBy("run").applyInArrow(_label(k), "vec_id long, cluster int, distance long"), "clusters")
    dealt.unpersist()
    inertia = {r.cluster: int(r.total) for r in labelled.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    stats = spark.createDataFrame([(j, inertia[j], sum(inertia.values()), digests[j]) for j in sorted(inertia)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(F.broadcast(stats), "cluster").select("vec_id", "cluster", "distance", *stats.columns[1:])    # at most k rows


def embedding_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Eight clusters of the ``embeddings`` table, by components in steps of 1/1024."""
    return cluster(scaled_vectors(spark.read.parquet(f"{table_dir}/embeddings.parquet")))
