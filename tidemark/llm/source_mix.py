"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Full passes over a source come first; what is
left of its budget goes to a weighted sample of its documents, drawn as Efraimidis
and Spirakis do: a document of weight w gets an exponential key of rate w, and the
least keys are taken until their words fill the budget. Running sums are made in
two levels, so a source with most of all rows spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import column_slices, sorted_distinct, split_words, window_hashes
from tidemark.operators.joins import fan_out
from tidemark.operators.ranking import exact_rank
from tidemark.session import materialize, shared_root

#: Most passes over one source.
MOST_EPOCHS = 3
#: Weights of the sources in code point order, repeated.
WEIGHTS = (1, 2, 3)
#: A gap is filled from the documents after it, over so many times the words of the source's longest one.
REACH = 32

_LETTER = np.zeros(256, np.int64)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and quality of each text: its share of letters times its share of 5-word runs that are new."""
    for batch in batches:
        sizes, quality = [], []
        for _, _, texts in column_slices(batch.column("text")):
            words = split_words(texts)
            letters = np.concatenate([[0], np.cumsum(_LETTER[words.data])])
            inked = np.concatenate([[0], np.cumsum(words.end - words.start)])
            runs = window_hashes(words.hashes(), 5)
            for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                own = runs[a:max(a, b - 4)]
                fresh = len(sorted_distinct(own)) / len(own) if len(own) else 1
                ink = max(1, int(inked[b] - inked[a]))
                quality.append(max(0.001, fresh * int(letters[words.doc_from[i + 1]] - letters[words.doc_from[i]]) / ink))
            sizes.append(words.counts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), batch.column("draw"),
             pa.array(np.concatenate(sizes) if sizes else [], pa.int64()), pa.array(quality, pa.float64())],
            ["doc_id", "source", "draw", "size", "quality"])


def weighted_documents(documents: DataFrame, seed: int = 11) -> DataFrame:
    """Return ``doc_id, source, size, draw_key``: words of the text and the key by which the document is drawn.

    Keys follow from the seed and the document, so reruns agree. Null texts have
    no words. Other columns are ignored.
    """
    drawn = documents.select("doc_id", "source", "text", F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw"))
    rated = drawn.mapInArrow(_weigh, "doc_id long, source string, draw long, size long, quality double")
    uniform = (F.shiftrightunsigned("draw", 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return rated.select("doc_id", "source", "size", (-F.log(uniform) / F.col("quality")).alias("draw_key"))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size)``, one row each.

    Sources in code point order, null last, take turns at the weights and share the
    sum of all sizes. None gets over ``most`` times its size; the excess is shared
    again among the others by weight until none is above.
    """
    spark = sources.sparkSession
    shared_root(spark)
    ranked = exact_rank(sources.withColumn("unnamed", F.col("source").isNull()), [], ["unnamed", "source"])
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("pos") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = materialize(spark, ranked.select("source", "source_size", turn.cast("long").alias("weight")), "source-weights")
    limit = F.col("source_size") * most
    everything = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while True:
        above = limit < F.lit(level) * F.col("weight")
        state = ranked.agg(F.sum(F.when(above, limit).otherwise(0)), F.sum(F.when(above, 0).otherwise(F.col("weight"))), F.count_if(above)).first()
        if state[2] == full or not state[1]:
            break
        full, level = state[2], (everything - state[0]) / state[1]
    return ranked.select("source", "source_size", F.least(limit.cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def _running_sizes(docs: DataFrame) -> DataFrame:
    """Add ``running``: the words of the source's documents up to this one in the order of their keys."""
    spark = docs.sparkSession
    order = ["draw_key", "doc_id", "size"]
    # written once, so that both levels see the same parts
    ranged = materialize(spark, docs.repartitionByRange("source", *order).withColumn("part", F.spark_partition_id()), "drawn-documents")
    inner = Window.partitionBy("part", "source").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    outer = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("part", "source").agg(F.sum("size").alias("held"))
              .select(F.col("part").alias("at"), F.col("source").alias("of"), F.coalesce(F.sum("held").over(outer), F.lit(0)).alias("before")))
    inside = ranged.withColumn("inside", F.sum("size").over(inner))
    return (inside.join(before, (F.col("part") == F.col("at")) & F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", (F.col("inside") + F.col("before")).alias("running")))


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Take each next document that still fits into what is left, and one more if it ends nearer to the target."""
    rows = rows.sort_values("running", ignore_index=True)
    left, chosen = rows["left"].iloc[0], np.zeros(len(rows), bool)
    for i, size in enumerate(rows["size"].tolist()):
        if size <= left:
            left -= size
            chosen[i] = True
    over = rows["size"].where(~chosen)
    if over.min() < 2 * left:
        chosen[over.idxmin()] = True
    return rows.loc[chosen, ["of", "running"]]


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, taken`` for every row of :func:`weighted_documents`.

    ``taken`` is the document's size times the passes that include it. What the last
    document in order would exceed is filled with shorter ones after it. Documents
    are taken whole, so a source may stay off its target by part of a short one.
    """
    spark = docs.sparkSession
    docs = materialize(spark, docs, "weighted-documents")
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    targets = materialize(spark, targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("of"), "source_size", "target", epochs.alias("epochs"),
                                                (F.col("target") - epochs * F.col("source_size")).alias("budget")), "source-targets")
    keyed = _running_sizes(docs).withColumn("of", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    rows = materialize(spark, fan_out(keyed, targets, "of"), "mix-candidates")
    fits = F.col("running") <= F.col("budget")
    left = rows.groupBy("of").agg((F.first("budget") - F.coalesce(F.max(F.when(fits, F.col("running"))), F.lit(0))).alias("left"), F.max("size").alias("longest"))
    next_ones = fan_out(rows.where(~fits & (F.col("size") > 0)), left, "of").where(F.col("running") <= F.col("budget") + REACH * F.col("longest"))
    fillers = next_ones.select("of", "running", "size", "left").groupBy("of").applyInPandas(_fill, "of string, running long").withColumn("fills", F.lit(True))
    epochs = F.col("epochs") + (fits | F.coalesce("fills", F.lit(False))).cast("long")
    return (fan_out(rows, fillers, ["of", "running"], "left")
            .select("doc_id", "source", "size", "source_size", "target", F.when(F.col("size") > 0, F.col("size") * epochs).otherwise(F.lit(0)).alias("taken")))


def mixed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes from each, with its source's size and target."""
    return mix(weighted_documents(spark.read.parquet(f"{table_dir}/documents.parquet")))
