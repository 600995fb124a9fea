"""How far the sources of a language differ in their words, and by which words.

Two sources are compared over all words the language keeps. Most words are missing
from most sources, so a pair's value starts from what it would be if no word
occurred in either, and is corrected where words do occur. Corrections for words
that occur in both come from a frequent-pattern tree: each word is a path of its
sources in order, with the word's probability there. Words with equal paths are one
entry with a multiplicity, and words with an equal start share its nodes, so a pair
of nodes is computed once for all words below it. Entries are sorted, which lets a
task walk its part of the tree depth first and hold one path at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import column_slices, split_words
from tidemark.operators.joins import fan_out
from tidemark.session import materialize

#: Probabilities are whole numbers of this part.
UNIT = 1_000_000_000
#: Documents of a language that a word must occur in.
LEAST_DOCUMENTS = 3
#: Words listed per source.
TOP_TERMS = 200
#: Corrections that a task holds before it adds them up.
_HELD = 1 << 20

_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


def _slice_terms(texts: pa.Array, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Group, occurrences, documents and text of each word of each group; documents come sorted by group."""
    words = split_words(texts, lower=True, separators=_NO_LETTER)
    h = words.hashes()
    order = np.argsort(h, kind="stable")      # keeps the documents of a word in order
    doc = np.repeat(np.arange(len(words)), words.counts)[order]
    h, of = h[order], group[doc]
    fresh = np.ones(len(h), bool)
    fresh[1:] = (h[1:] != h[:-1]) | (of[1:] != of[:-1])
    at = np.flatnonzero(fresh)
    new_doc = fresh.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    start, end = words.start[order[at]], words.end[order[at]]
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    letters = words.data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]
    terms = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(letters))
    docs = np.add.reduceat(new_doc.astype(np.int64), at) if len(at) else at
    return of[at], np.diff(np.append(at, len(h))), docs, terms


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, texts in column_slices(batch.column("text")):
            part = batch.slice(a, b - a)
            groups = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
            keys = {k: i for i, k in enumerate(dict.fromkeys((g["lang"], g["source"]) for g in groups.to_pylist()))}
            group = np.array([keys[g["lang"], g["source"]] for g in groups.to_pylist()], np.int64)
            order = np.argsort(group, kind="stable")
            of, n, docs, terms = _slice_terms(texts.take(pa.array(order)), group[order])
            names = list(keys)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in names], pa.string()).take(pa.array(of)), pa.array([k[1] for k in names], pa.string()).take(pa.array(of)),
                 terms.cast(pa.string()), pa.array(n, pa.int64()), pa.array(docs, pa.int64())], ["lang", "source", "term", "n", "docs"])


def kept_terms(documents: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Return ``lang, term, total, cells``: words in at least ``least`` documents of a language, with ``source, n`` of each source.

    A word is a run of letters, A-Z in lower case; every character beyond ASCII
    counts as a letter. Repeated rows are documents of their own.
    """
    counts = (documents.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return (counts.groupBy("lang", "term")
            .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("cells"))
            .where(F.col("docs") >= least).drop("docs"))


def _probability(count: str, total: str, terms: str) -> Column:
    """1 + floor(UNIT * (count + 1) / (total + terms)), exactly; 1 where nothing is counted."""
    return F.expr(f"1 + coalesce((cast({count} as decimal(20,0)) + 1) * {UNIT} div nullif({total} + {terms}, 0), 0)")


def _gap(p: str, q: str) -> Column:
    """Chi-square term of probability ``p`` against ``q``, rounded down."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class _Path:
    """The open path of the tree and the corrections found so far.

    Sums are kept in 64 bits; partial sums may wrap, which leaves the final value
    right, since that fits.
    """

    def __init__(self):
        self.slot = self.base = self.p = self.terms = np.zeros(0, np.int64)
        self.found: list[np.ndarray] = []
        self.held = 0

    def close(self, keep: int) -> None:
        """Leave the nodes after the first ``keep``, each paired with its ancestors for all terms below it."""
        if keep == len(self.slot):
            return
        through = np.cumsum(self.terms[keep:][::-1])[::-1]
        if keep:
            self.terms[keep - 1] += through[0]
        node, above = np.nonzero(np.arange(len(self.slot)) < np.arange(keep, len(self.slot))[:, None])
        times, node = through[node], node + keep
        for a, b in ((above, node), (node, above)):
            p_a, p_b, base_a, base_b = self.p[a], self.p[b], self.base[a], self.base[b]
            more = _gaps(p_a, p_b) - _gaps(p_a, base_b) - _gaps(base_a, p_b) + _gaps(base_a, base_b)
            self.found.append(np.stack([self.slot[a], self.slot[b], more * times]))
        self.held += 2 * len(node)

    def enter(self, slot: np.ndarray, base: np.ndarray, p: np.ndarray, terms: int) -> None:
        """Go on to the next path in order."""
        m = min(len(slot), len(self.slot))
        same = (slot[:m] == self.slot[:m]) & (p[:m] == self.p[:m])
        keep = m if same.all() else int(same.argmin())
        self.close(keep)
        self.slot, self.base, self.p = slot, base, p
        self.terms = np.concatenate([self.terms[:keep], np.zeros(len(slot) - keep, np.int64)])
        self.terms[-1] += terms

    def sums(self, lang: str) -> pa.RecordBatch:
        """Add up and hand over the corrections of each pair."""
        a, b, more = np.concatenate([np.zeros((3, 0), np.int64), *self.found], axis=1)
        order = np.lexsort((b, a))
        a, b, more = a[order], b[order], more[order]
        at = np.flatnonzero(np.concatenate([a[:1] == a[:1], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        self.found, self.held = [], 0
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(a[at], pa.int64()), pa.array(b[at], pa.int64()),
                                           pa.array(np.add.reduceat(more, at) if len(at) else at, pa.int64())], ["lang", "a", "b", "more"])


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections of each pair of sources from one part of the tree, its paths in order."""
    path, now = _Path(), None
    for batch in batches:
        nodes = batch.column("path").flatten()
        slot, base, p = (nodes.field(c).to_numpy() for c in ("slot", "base", "p"))
        first = 0
        for lang, length, terms in zip(batch.column("lang").to_pylist(), batch.column("path").value_lengths().to_pylist(), batch.column("terms").to_pylist()):
            if lang != now or path.held > _HELD:
                if lang != now:
                    path.close(0)
                if path.found:
                    yield path.sums(now)
                if lang != now:
                    path, now = _Path(), lang
            at = slice(first, first + length)
            path.enter(slot[at], base[at], p[at], terms)
            first += length
    path.close(0)
    if path.found:
        yield path.sums(now)


def _pair_values(items: DataFrame, groups: DataFrame) -> DataFrame:
    """Value of every other source of the language for each source."""
    paths = (items.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("slot", "base", "p"))).alias("path"))
             .groupBy("lang", "path").agg(F.count("*").alias("terms")))
    both = (paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
            .mapInArrow(_walk, "lang string, a long, b long, more long"))
    other = groups.select("lang", F.col("slot").alias("other"), F.col("base").alias("other_base"))
    one = fan_out(items.groupBy("lang", "slot", "base", "p").agg(F.count("*").alias("terms")), other, "lang").where("slot != other")
    ahead = one.select("lang", F.col("slot").alias("a"), F.col("other").alias("b"), (F.col("terms") * (_gap("p", "other_base") - _gap("base", "other_base"))).alias("more"))
    behind = one.select("lang", F.col("other").alias("a"), F.col("slot").alias("b"), (F.col("terms") * (_gap("other_base", "p") - _gap("other_base", "base"))).alias("more"))
    more = both.unionByName(ahead).unionByName(behind).groupBy("lang", "a", "b").agg(F.sum(F.col("more").cast("decimal(38,0)")).alias("more"))
    pairs = fan_out(groups.select("lang", "source", F.col("slot").alias("a"), "base", "terms"),
                    other.join(groups.select("lang", F.col("slot").alias("other"), F.col("source").alias("item")), ["lang", "other"]), "lang").where("a != other")
    return (pairs.withColumnRenamed("other", "b").join(more, ["lang", "a", "b"], "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item",
                    (F.col("terms") * _gap("base", "other_base") + F.coalesce("more", F.lit(0))).cast("long").alias("value")))


def source_divergence(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by the words of ``documents(lang, source, text)``.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` an item is
    another source, and its value the chi-square distance of the source's word
    probabilities from that source's, over all kept words. In part ``term`` the
    items are the ``top`` words that the source uses most above its language. Ranks
    go by value, then by item. Nulls count as empty texts and names; a source without
    words is compared like the others, and an empty table gives an empty result.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    words = materialize(spark, kept_terms(docs, least), "kept-terms")
    cells = words.select("lang", "term", "total", F.inline("cells"))
    langs = words.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_words"))
    groups = (docs.select("lang", "source").distinct()
              .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["words", "terms", "lang_words"]))
    slot = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long")
    groups = materialize(spark, groups.withColumns({"slot": slot, "base": _probability("0", "words", "terms")}), "source-words")
    items = fan_out(cells, groups, ["lang", "source"]).select(
        "lang", "source", "term", "slot", "base", _probability("n", "words", "terms").alias("p"), _probability("total", "lang_words", "terms").alias("q"))
    items = materialize(spark, items, "term-probabilities")
    terms = items.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap("p", "q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (_pair_values(items, groups).withColumn("rank", rank)
            .unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top)))


def corpus_divergence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare the sources of the ``documents`` table."""
    return source_divergence(spark.read.parquet(f"{table_dir}/documents.parquet"))
