"""Near-duplicate documents by MinHash with tensored banding, links confirmed on full sets.

Plain banding needs ``tables * rows`` minhash values per document. Here two small
collections of ``side`` half-keys, each built from ``rows`` minhash values, are
combined pair by pair into ``side * side`` table keys, so 2 * 10 * 3 = 60 minhash
values serve 100 tables of 6 rows. Two documents meet in a table if one half-key
agrees in each collection; at the default similarity of 0.8 that fails for about
3 pairs in 1000, and quickly more rarely above it.

Documents that meet form candidate clusters. Links inside a cluster are confirmed
on the whole shingle sets, and confirmed links alone decide the components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.streams import grouped
from tidemark.llm.text import column_slices, mix, shingle_sets, split_words
from tidemark.session import materialize

SIDE = 10
ROWS = 3
#: Shingles that one block of a cluster holds; two blocks meet in one task.
BLOCK_SHINGLES = 400_000

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, halves array<long>"


def _half_keys(values: np.ndarray, first: np.ndarray, side: int, rows: int) -> np.ndarray:
    """Half-keys (document x 2*side) of the non-empty sets ``values[first[i]:first[i+1]]``."""
    rng = np.random.default_rng(20_011)
    masks = rng.integers(0, 1 << 63, 2 * side * rows, dtype=np.uint64)
    factors = rng.integers(0, 1 << 63, 2 * side * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.zeros((len(first) - 1, 2 * side), np.uint64)
    for i in range(2 * side * rows):
        least = np.minimum.reduceat((values ^ masks[i]) * factors[i], first[:-1])
        keys[:, i // rows] = mix(keys[:, i // rows] + least + np.uint64(i // rows + 1))
    return keys


def _sketch(width: int, side: int, rows: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in column_slices(batch.column(1)):
                sets = list(shingle_sets(split_words(texts, lower=True), width))
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                halves = np.zeros((len(sets), 2 * side), np.uint64)
                prints = np.zeros((2, len(sets)), np.uint64)
                full = np.flatnonzero(sizes)
                if len(full):
                    values = np.concatenate(sets)
                    first = np.concatenate([[0], np.cumsum(sizes[full])])
                    halves[full] = _half_keys(values, first, side, rows)
                    for k, turn in enumerate((3, 7)):
                        prints[k, full] = np.add.reduceat(mix(values ^ np.uint64(turn)), first[:-1])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sets) + 1, dtype=np.int32) * (2 * side)), pa.array(halves.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints), lists],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "halves"])
    return run


def _candidates(reps: DataFrame, side: int) -> DataFrame:
    """Links ``a, b`` between the documents of a table bucket and the least id in it."""
    halves = reps.select("doc_id", F.posexplode("halves").alias("slot", "half"))
    again = halves.groupBy("half").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    live = halves.join(again.select("half"), "half").groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("slot") < side, F.col("half"))).alias("left"),
        F.collect_set(F.when(F.col("slot") >= side, F.col("half"))).alias("right"))
    keys = live.select("doc_id", F.explode("left").alias("l"), "right").select(
        "doc_id", "l", F.explode("right").alias("r")).select("doc_id", F.xxhash64("l", "r").alias("key"))
    keys = materialize(reps.sparkSession, keys, "near-keys")
    buckets = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("hi")).where("a < hi")
    return keys.join(buckets, "key").where("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct()


def _link_rows(sets: list[np.ndarray], ids: list[int], n_left: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents joined by a similarity of ``percent`` or more.

    With ``n_left`` below the number of sets, only pairs of a left and a right
    set count. Pairs that earlier links already connect are left out.
    """
    n = len(sets)
    sizes = np.fromiter(map(len, sets), np.int64, n)
    owner = np.repeat(np.arange(n), sizes)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    begin = np.searchsorted(codes[order], np.arange(codes.max() + 2))
    owners, ends = owner[order], np.concatenate([[0], np.cumsum(sizes)])
    label = np.arange(n)
    links = []
    inner = n_left == n
    for x in range(n_left):
        other = label != label[x]
        other[:x + 1 if inner else n_left] = False
        if not other.any():
            continue
        mine = codes[ends[x]:ends[x + 1]]
        length = begin[mine + 1] - begin[mine]
        at = np.repeat(begin[mine] - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
        shared = np.bincount(owners[at], minlength=n)
        for y in np.flatnonzero(other & (100 * shared >= percent * (sizes + sizes[x] - shared))):
            if label[y] != label[x]:
                label[label == label[y]] = label[x]
                links.append((ids[x], ids[y]))
    return links


def _confirm(width: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, ["cluster", "pair"]):
            rows = rows.sort_by([("part", "ascending"), ("doc_id", "ascending")])
            part = rows["part"].to_numpy()
            sets = [s for _, _, t in column_slices(rows["text"]) for s in shingle_sets(split_words(t, lower=True), width)]
            n_left = int((part == part[0]).sum())
            links = _link_rows(sets, rows["doc_id"].to_pylist(), n_left, percent)
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
    return run


def _to_pivot(width: int):
    """Distance of every document to its cluster's least id, which leads each run of rows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = pivot = None
        for batch in batches:
            ids, gaps = [], []
            clusters, salts = batch.column("cluster").to_pylist(), batch.column("salt").to_pylist()
            leads, names = batch.column("lead").to_pylist(), batch.column("doc_id").to_pylist()
            for a, b, texts in column_slices(batch.column("text")):
                for i, own in zip(range(a, b), shingle_sets(split_words(texts, lower=True), width)):
                    if leads[i] == 0:
                        if key != (clusters[i], salts[i]):
                            key, pivot = (clusters[i], salts[i]), own
                        continue
                    shared = len(np.intersect1d(own, pivot, assume_unique=True))
                    ids.append(names[i])
                    gaps.append(1 - shared / (len(own) + len(pivot) - shared))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(gaps, pa.float64())], names=["doc_id", "gap"])
    return run


def _bands(members: DataFrame, width: int, percent: int, block: int) -> DataFrame:
    """Add ``band``: how far a document of a many-block cluster is from the cluster's least id.

    A band is half the distance at which links end, so by the triangle
    inequality of the Jaccard distance only bands up to two apart can hold links,
    and bands 0 and 1 link to that least id. A band includes its upper end, whichever
    way the distance was rounded. Clusters of one block get band -1.
    """
    large = members.where(F.col("weight") > block)
    salts = F.ceil(F.col("weight") / block).cast("int")
    rest = large.where("doc_id != cluster").withColumn("salt", F.pmod(F.xxhash64("doc_id"), salts).cast("int")).withColumn("lead", F.lit(1))
    lead = large.where("doc_id = cluster").withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1))).withColumn("lead", F.lit(0))
    cols = ["cluster", "salt", "lead", "doc_id", "text"]
    gaps = (lead.select(cols).union(rest.select(cols)).repartition("cluster", "salt")
            .sortWithinPartitions("cluster", "salt", "lead").mapInArrow(_to_pivot(width), "doc_id long, gap double"))
    step = (100 - percent) / 200 or 0.01
    near = gaps.groupBy("doc_id").agg(F.floor(F.greatest(F.min("gap") - 1e-9, F.lit(0.0)) / step).cast("int").alias("gap_band"))
    return members.join(near, "doc_id", "left").withColumn("band", F.coalesce("gap_band", F.lit(-1))).drop("gap_band")


def _confirmed_links(documents: DataFrame, clusters: DataFrame, width: int, percent: int, block: int) -> DataFrame:
    """Links that hold on full sets, enough of them to connect each component."""
    spark = documents.sparkSession
    weights = clusters.groupBy("cluster").agg(F.sum("n_shingles").alias("weight"))
    members = documents.join(clusters.join(weights, "cluster"), "doc_id")
    members = materialize(spark, members.select("doc_id", "text", "n_shingles", "cluster", "weight"), "near-members")
    banded = _bands(members, width, percent, block)
    banded = materialize(spark, banded.select("doc_id", "cluster", "band", "n_shingles"), "near-bands")
    near = banded.where("band in (0, 1) and doc_id != cluster").select(F.col("cluster").alias("a"), F.col("doc_id").alias("b"))
    parts = banded.groupBy("cluster", "band").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("n_parts"))
    left = parts.withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(F.col("n_parts"), F.lit(1)) - 1)))
    right = left.select("cluster", F.col("band").alias("band2"), F.col("part").alias("part2"))
    pairs = left.join(right, "cluster").where(
        "band2 between band and band + 2 and (band < band2 or part <= part2) and not (band >= 0 and band2 < 2)")
    pairs = pairs.withColumn("pair", F.xxhash64("band", "part", "band2", "part2"))
    sides = F.array_distinct(F.array(F.struct(F.col("band"), F.col("part")), F.struct(F.col("band2").alias("band"), F.col("part2").alias("part"))))
    needs = pairs.select("cluster", "pair", F.explode(sides).alias("s")).select("cluster", "pair", "s.band", "s.part")
    placed = banded.join(parts, ["cluster", "band"]).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.greatest(F.col("n_parts"), F.lit(1))).cast("int"))
    work = members.select("doc_id", "text").join(
        placed.select("doc_id", "cluster", "band", "part").distinct().join(needs, ["cluster", "band", "part"]), "doc_id")
    work = work.select("cluster", "pair", (F.col("band").cast("long") * 1_000_000_000 + F.col("part")).alias("part"), "doc_id", "text")
    found = (work.repartition("cluster", "pair").sortWithinPartitions("cluster", "pair")
             .mapInArrow(_confirm(width, percent), "a long, b long"))
    return found.union(near)


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, side: int = SIDE, rows: int = ROWS,
                    block: int = BLOCK_SHINGLES) -> DataFrame:
    """Find groups of near copies among ``documents(doc_id, text, ...)``.

    Texts are lower-cased (A-Z) and cut at white space; a document's set holds
    its distinct ``width``-word shingles, or its whole sequence if it has fewer
    words. Documents are linked if their sets share at least ``percent`` % of
    their union. Returns one row per input row: ``doc_id, n_shingles,
    component_id, kept``; ``component_id`` is the least ``doc_id`` that links
    reach and ``kept`` marks that document.

    Null and blank texts have no shingles and link with nothing. Rows that
    repeat a ``doc_id`` count as one document with the links of each of its
    texts. A null ``doc_id`` gives a null component and is kept. Other columns
    are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = materialize(spark, texts.mapInArrow(_sketch(width, side, rows), _SKETCH), "near-sketch")
    filled = sketch.where("n_shingles > 0 and doc_id is not null")
    same = ["set_a", "set_b", "n_shingles"]
    classes = filled.groupBy(same).agg(F.min("doc_id").alias("rep"))
    copies = filled.join(classes, same).where("rep != doc_id").select(F.col("rep").alias("a"), F.col("doc_id").alias("b")).distinct()
    copies = materialize(spark, copies, "near-copies")
    reps = filled.join(classes.withColumnRenamed("rep", "doc_id"), [*same, "doc_id"], "left_semi")
    candidates = _candidates(reps, side)
    clusters = connected_components(candidates).select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"))
    clusters = clusters.join(reps.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles")), "doc_id")
    links = _confirmed_links(texts, clusters, width, percent, block)
    found = connected_components(links.union(copies))
    out = sketch.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Component of near copies (4-word shingles, 80 % similar) of every row of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{table_dir}/documents.parquet"), width=4)
