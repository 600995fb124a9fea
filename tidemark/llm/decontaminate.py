"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item are compared if they share a run of ``match``
words. Tiling then marks their longest common run, again and again among the
words not yet marked, until no run of ``match`` words is left. The share of the
item's words under tiles is its coverage, which doesn't depend on the order in
which a document has the item's parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import Words, column_slices, sorted_distinct, split_words, window_hashes
from tidemark.session import materialize

MATCH = 5
COVERAGE = 0.5
#: Bits of the filter that lets a document's runs pass if the benchmark may have them:
#: 2 MB at any size of the benchmark. What passes wrongly falls away in the join.
FILTER_BITS = 24

_BYTES = np.arange(256)
_GAP = (_BYTES < 0x80) & ~np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))


#: Scripts written without spaces between words.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def _words(texts: pa.Array) -> Words:
    """Words in lower case; each character of a script without spaces is a word."""
    return split_words(pc.replace_substring_regex(pc.utf8_lower(texts), _UNSPACED, r" \1 "), separators=_GAP)


def _item_rows(match: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in column_slices(batch.column(1)):
                words = _words(texts)
                h = words.hashes()
                own = [h[x:y] for x, y in zip(words.first[:-1], words.first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([x.view(np.int64) for x in own], pa.list_(pa.int64())),
                     pa.array([sorted_distinct(window_hashes(x, match)).view(np.int64) for x in own], pa.list_(pa.int64()))],
                    names=["item_id", "item_words", "seeds"])
    return run


def _filter_bits(seeds: DataFrame) -> np.ndarray:
    """Which values of a seed's lowest bits occur; at most 2^18 rows reach the driver."""
    low = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    words = seeds.groupBy(F.shiftright(low, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(seed & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def _document_rows(sent, match: int):
    """The parts of a document that may be in the benchmark: seeds, and words with their places."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = sent.value
        for batch in batches:
            for a, b, texts in column_slices(batch.column(1)):
                words = _words(texts)
                h = words.hashes()
                runs = window_hashes(h, match)
                hits = np.flatnonzero(allowed[(runs & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)])
                doc = np.searchsorted(words.first, hits, "right") - 1
                inside = hits + match <= words.first[doc + 1]
                hits, doc = hits[inside], doc[inside]
                found, begin = np.unique(doc, return_index=True)
                rows = defaultdict(list)
                for d, at in zip(found.tolist(), np.split(hits, begin[1:])):
                    places = np.unique(at[:, None] + np.arange(match))
                    rows["doc_id"].append(batch.column(0)[a + d].as_py())
                    rows["places"].append(places - words.first[d])
                    rows["words"].append(h[places].view(np.int64))
                    rows["seeds"].append(sorted_distinct(runs[at]).view(np.int64))
                if rows:
                    longs = pa.list_(pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows["doc_id"], pa.int64()), *(pa.array(rows[c], longs) for c in ("places", "words", "seeds"))],
                        names=["doc_id", "places", "words", "seeds"])
    return run


def tiled_words(item: np.ndarray, words: np.ndarray, places: np.ndarray, match: int) -> int:
    """Number of words of ``item`` under greedy tiles of at least ``match`` words.

    ``places`` holds the position of each of ``words`` in its document; a tile
    covers neighbouring positions only.
    """
    item_free, word_free = np.ones(len(item), bool), np.ones(len(words), bool)
    seeds = defaultdict(list)
    for i, h in enumerate(window_hashes(item, match).tolist()):
        seeds[h].append(i)
    joined = np.diff(places) == 1
    pairs = [(i, j) for j, h in enumerate(window_hashes(words, match).tolist()) if h in seeds and joined[j:j + match - 1].all()
             for i in seeds[h]]
    marked = 0
    while pairs:
        # runs of seeds on one diagonal make one match, as long as the words are free
        left = [(i, j) for i, j in pairs if item_free[i:i + match].all() and word_free[j:j + match].all()]
        best, starts, ends = (0, 0, 0), set(left), {}
        for i, j in sorted(left, reverse=True):
            ends[i, j] = ends[i + 1, j + 1] + 1 if (i + 1, j + 1) in starts else match
            best = max(best, (ends[i, j], -i, -j))
        if not best[0]:
            break
        length, i, j = best[0], -best[1], -best[2]
        item_free[i:i + length] = word_free[j:j + length] = False
        marked += length
        pairs = left
    return marked


def _coverage(match: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for item, words, places in zip(*(batch.column(c) for c in ("item_words", "words", "places"))):
                item, words, places = (x.values.to_numpy() for x in (item, words, places))
                out.append(tiled_words(item.view(np.uint64), words.view(np.uint64), places, match) / len(item))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(out, pa.float64())],
                                             names=["doc_id", "item_id", "coverage"])
    return run


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, match: int = MATCH) -> DataFrame:
    """``doc_id, item_id, coverage`` of every document and item that share ``match`` words in a row.

    Words are runs of letters and digits, lower-cased in every script; where a script
    has no spaces, each character is one. Null and
    empty texts, items of fewer than ``match`` words and null ids overlap with nothing.
    Of rows that repeat an id the greatest coverage counts. Other columns are ignored.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(
        _item_rows(match), "item_id long, item_words array<long>, seeds array<long>")
    items = materialize(spark, items.where(F.size("seeds") > 0), "benchmark-items")
    seeds = items.select("item_id", F.explode("seeds").alias("seed")).distinct()
    sent = spark.sparkContext.broadcast(_filter_bits(seeds))
    parts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _document_rows(sent, match), "doc_id long, places array<long>, words array<long>, seeds array<long>")
    parts = materialize(spark, parts, "benchmark-parts")
    shared = parts.select("doc_id", F.explode("seeds").alias("seed")).join(seeds, "seed").select("doc_id", "item_id").distinct()
    pairs = shared.join(parts.drop("seeds"), "doc_id").join(items.drop("seeds"), "item_id")
    tiled = pairs.select("doc_id", "item_id", "item_words", "words", "places").mapInArrow(
        _coverage(match), "doc_id long, item_id long, coverage double")
    return tiled.groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"))


def contaminated(documents: DataFrame, benchmark: DataFrame, match: int = MATCH, coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item: ``doc_id, item_ids, coverage``.

    ``item_ids`` lists those items in order, ``coverage`` is the greatest. See
    :func:`benchmark_overlaps` for nulls, repeats and short items.
    """
    found = benchmark_overlaps(documents, benchmark, match).where(F.col("coverage") >= coverage)
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("coverage").alias("coverage"))


def contaminated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows of ``documents`` that hold half or more of an item of ``benchmark``, with these items."""
    return contaminated(spark.read.parquet(f"{table_dir}/documents.parquet"), spark.read.parquet(f"{table_dir}/benchmark.parquet"))
