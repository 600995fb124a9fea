"""Cross-entropy difference of documents between two matched n-gram models.

The target model counts the documents of a chosen set, the background model all
others. Both are interpolated bigram models over one vocabulary, the words of all
documents. A document's score is its mean loss per word under the target model
less that under the background model, so low scores read like the target. Its own
words are left out of the model that counted them.

Counts cover the whole corpus. Documents are dealt into blocks. A block sends each
of its distinct n-grams once, with its counts, to the part of the hash space that
owns it, and gets the total counts back in the same order. A frequent n-gram thus
costs an entry per block, not per occurrence, and no task holds a whole model.
Entries travel as compressed gaps between sorted hashes, about 5 bytes each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import column_slices, mix, sorted_distinct, split_words
from tidemark.session import materialize

#: Text of a block, and text for each part of the hash space.
BLOCK_BYTES = 16 << 20
#: Weight of the bigram estimate; the rest falls to single words.
BIGRAM_WEIGHT = 0.6

#: Text whose words are held as arrays at a time.
_SLICE_BYTES = 1 << 20
#: N-grams are told apart by the upper 52 bits of their hashes.
_SPARE_BITS = np.uint64(12)
#: Lowest bit kept; set in pairs, clear in single words.
_PAIR = np.uint64(1) << _SPARE_BITS
_HIGH = ~(_PAIR - np.uint64(1))
#: Stands before the first word of every text.
_START = _PAIR << np.uint64(1)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word, of the word before it and of both, and the first word of each text."""
    words = split_words(texts, lower=True)
    h = words.hashes() & _HIGH & ~_PAIR
    before = np.concatenate([h[:0], [_START], h[:-1]])[:len(h)]
    before[words.first[:-1][words.counts > 0]] = _START
    return h, before, mix(mix(before) + h) & _HIGH | _PAIR, words.first


def _pack(values: np.ndarray) -> bytes:
    """Compress integers that are mostly small: all their lowest bytes first, then the next ones."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def _unpack(packed: pa.Scalar, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed.as_buffer(), 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8")[:, 0]


def _places(own: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Where n-grams stand among a block's; looked up in order, which spares the processor's cache."""
    order = np.argsort(grams)
    out = np.empty(len(grams), np.int64)
    out[order] = np.searchsorted(own, grams[order])
    return out


def _distinct(texts: pa.ChunkedArray) -> np.ndarray:
    """Sorted distinct n-grams of a block."""
    own = np.array([_START])
    held: list[np.ndarray] = []
    for _, _, some in column_slices(texts, _SLICE_BYTES):
        h, _, pairs, _ = _grams(some)
        held += [sorted_distinct(h), sorted_distinct(pairs)]
    return sorted_distinct(np.concatenate([own, *held]))


def _count(texts: pa.ChunkedArray, chosen: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each n-gram of a block occurs in all and in the chosen texts."""
    total, target = np.zeros(len(own), np.uint32), np.zeros(len(own), np.uint32)
    for a, b, some in column_slices(texts, _SLICE_BYTES):
        h, _, pairs, first = _grams(some)
        size = np.diff(first)
        inside = np.repeat(chosen[a:b], size)
        starts = np.full((size > 0).sum(), _START), np.full((chosen[a:b] & (size > 0)).sum(), _START)
        for counts, grams in ((total, (h, pairs, starts[0])), (target, (h[inside], pairs[inside], starts[1]))):
            for some_grams in grams:
                found, times = np.unique(some_grams, return_counts=True)
                counts[np.searchsorted(own, found)] += times.astype(np.uint32)
    return total, target


def _bounds(own: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the hash space begins among sorted hashes, and their number."""
    return np.append(np.searchsorted(own, np.array([(i << 64) // parts for i in range(parts)], np.uint64)), len(own))


def _ask(parts: int):
    def run(rows: pa.Table, chosen: pa.Table) -> pa.Table:
        sent = {"part": [], "n": [], "grams": [], "total": [], "target": []}
        if rows.num_rows:
            own = _distinct(rows["text"])
            counts = _count(rows["text"], np.isin(rows["doc_id"].to_numpy(), chosen["doc_id"].to_numpy()), own)
            bounds = _bounds(own, parts)
            for part in np.flatnonzero(np.diff(bounds)).tolist():
                a, b = bounds[part:part + 2]
                gaps = np.diff(own[a:b] >> _SPARE_BITS, prepend=np.uint64(0))
                for name, value in zip(sent, (part, b - a, _pack(gaps), *(_pack(c[a:b]) for c in counts))):
                    sent[name].append(value)
        block = [rows["block"][0].as_py()] * len(sent["part"]) if rows.num_rows else []
        return pa.table({"block": pa.array(block, pa.int32()), "part": pa.array(sent["part"], pa.int32()), "n": pa.array(sent["n"], pa.int64()),
                         **{k: pa.array(sent[k], pa.binary()) for k in ("grams", "total", "target")}})
    return run


def _answer(rows: pa.Table) -> pa.Table:
    """Total counts of a part's n-grams, in the order in which each block sent them."""
    sizes = rows["n"].to_pylist()
    asked = np.concatenate([np.cumsum(_unpack(g, n)) for g, n in zip(rows["grams"], sizes)]) << _SPARE_BITS
    own, at = np.unique(asked, return_inverse=True)
    del asked
    total = {k: np.bincount(at, np.concatenate([_unpack(c, n) for c, n in zip(rows[k], sizes)]), len(own)).astype(np.int64)
             for k in ("total", "target")}
    ends = np.cumsum([0, *sizes])
    word = (own & _PAIR == 0) & (own != _START)
    # the part's share of the vocabulary and of all words goes with its first row
    rest = [0] * (rows.num_rows - 1)
    sums = {"vocabulary": word.sum(), "all_words": total["total"][word].sum(), "target_words": total["target"][word].sum()}
    return pa.table({"block": rows["block"], "part": rows["part"], "n": rows["n"],
                     **{k: pa.array([_pack(t[at[a:b]]) for a, b in zip(ends[:-1], ends[1:])], pa.binary()) for k, t in total.items()},
                     **{k: pa.array([int(v), *rest], pa.int64()) for k, v in sums.items()}})


def _loss(single: np.ndarray, before: np.ndarray, pair: np.ndarray, n_words: np.ndarray, vocabulary: int) -> np.ndarray:
    """Negative log probability of words from the counts of a model."""
    weight = np.where(before > 0, BIGRAM_WEIGHT, 0.0)
    word = (single + 1) / (n_words + vocabulary)
    return -np.log(weight * pair / np.maximum(before, 1) + (1 - weight) * word)


def _own(grams: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in its own text."""
    _, at, times = np.unique(mix(grams + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    return times[at].astype(float)


def _score(sums: dict[str, int]):
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        sizes, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        if rows.num_rows:
            own = _distinct(rows["text"])
            chosen = np.isin(rows["doc_id"].to_numpy(), answers["doc_id"].drop_null().to_numpy())
            answers = answers.filter(pc.is_valid(answers["n"])).sort_by("part")
            total, target = (np.concatenate([_unpack(c, n) for c, n in zip(answers[k], answers["n"].to_pylist())])
                             for k in ("total", "target"))
            totals = sums["all_words"] - sums["target_words"], sums["target_words"]
            for a, b, texts in column_slices(rows["text"], _SLICE_BYTES):
                h, before, pairs, first = _grams(texts)
                size = np.diff(first)
                text = np.repeat(np.arange(b - a), size)
                mine = _own(h, text)
                ahead = np.where(before == _START, 1.0, np.concatenate([[1.0], mine[:-1]])[:len(mine)])
                own_counts = mine, ahead, _own(pairs, text)
                found = [_places(own, x) for x in (h, before, pairs)]
                losses = []
                for k, model in enumerate([[total[f].astype(float) - target[f] for f in found], [target[f].astype(float) for f in found]]):
                    inside = (chosen[a:b] == bool(k))[text]
                    left = [m - inside * o for m, o in zip(model, own_counts)]
                    losses.append(_loss(*left, totals[k] - inside * size[text], sums["vocabulary"]))
                sums_to = np.concatenate([[0], np.cumsum(losses[1] - losses[0])])
                sizes.append(size)
                scores.append(np.diff(sums_to[first]) / np.maximum(size, 1))
        n = np.concatenate(sizes)
        return pa.table({"doc_id": rows["doc_id"].cast(pa.int64()), "n_words": pa.array(n), "score": pa.array(np.concatenate(scores), mask=n == 0)})
    return run


def cross_entropy_difference(documents: DataFrame, target: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score ``documents(doc_id, text, ...)`` against those whose ids are in ``target(doc_id)``.

    Returns ``doc_id, n_words, score``: the mean over a text's words, cut at white
    space and lower-cased (A-Z), of target loss less background loss in nats.
    Texts without words, null ones included, have a null score. With an empty
    target its model is uniform over the vocabulary. Repeated rows count each;
    rows with a null id belong to the background. Other columns are ignored.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")
    dealt = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").select("doc_id", "text", block)
    # rows without an id spread over the blocks by their text
    dealt = dealt.withColumn("block", F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), F.lit(blocks)).cast("int")).otherwise(F.col("block")))
    chosen = target.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct().select("doc_id", block)
    asked = dealt.groupBy("block").cogroup(chosen.groupBy("block")).applyInArrow(
        _ask(blocks), "block int, part int, n long, grams binary, total binary, target binary")
    answers = materialize(spark, asked.groupBy("part").applyInArrow(
        _answer, "block int, part int, n long, total binary, target binary, vocabulary long, all_words long, target_words long"), "gram-counts")
    names = ["vocabulary", "all_words", "target_words"]
    sums = {k: v or 0 for k, v in answers.agg(*(F.sum(n).alias(n) for n in names)).first().asDict().items()}
    answers = answers.select("block", "part", "n", "total", "target").unionByName(chosen, allowMissingColumns=True)
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(sums), "doc_id long, n_words long, score double")


def document_domain_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much every row of ``documents`` reads like those labelled good and not toxic."""
    labels = spark.read.parquet(f"{table_dir}/labels.parquet")
    return cross_entropy_difference(spark.read.parquet(f"{table_dir}/documents.parquet"), labels.where("quality = 1 and toxic = 0"))
