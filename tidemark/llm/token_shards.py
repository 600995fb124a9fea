"""Token-id shards with keyed access.

``write_shards`` encodes whole documents and writes, for each range of document
keys, ``<shard>.ids`` (token ids, nothing else, as little-endian unsigned
integers of 2 or 4 bytes) and ``<shard>.npz`` (a minimal perfect hash of the
keys with a fingerprint and the row range of each, and where each row's ids
begin). ``keys.npz`` holds the last key of each shard. :class:`TokenStore` finds
a document by its key: it reads one index, once, and one slice of ids.
"""

from __future__ import annotations

import io
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.perfect_index import PerfectIndex, fingerprints
from tidemark.llm.streams import worker_memory
from tidemark.llm.text import column_slices, split_words
from tidemark.session import materialize, scratch_dir

#: Key of rows without one; they are stored first and can't be looked up.
NO_KEY = -(1 << 63)
#: Parts whose ids a worker keeps for later texts.
_REMEMBERED = 2_000_000

_KIND = np.full(256, 3, np.uint8)                      # beyond ASCII
_KIND[:128] = 5                                        # punctuation and controls
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[list(range(65, 91)) + list(range(97, 123))] = 1
_KIND[48:58] = 2
_KIND[ord("'")] = 4
#: Kinds of neighbouring bytes that word-level pre-tokenizers never join.
_PARTS = np.zeros((6, 6), bool)
for _a, _b in ((1, 5), (5, 1), (1, 2), (2, 1), (2, 2), (2, 5), (5, 2)):
    _PARTS[_a, _b] = True


class WordEncoder:
    """Encode texts with a tokenizer that lower-cases, drops white space and splits at words.

    Such a tokenizer encodes every part of a text between white space, ASCII
    letters, digits and punctuation on its own, so each distinct part is encoded
    once and its ids are copied to all its places. Texts that may name a special
    token are encoded whole.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.begin, self.width = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, parts: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        width = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for f in found for i in f), np.uint32, int(width.sum()))
        at = np.searchsorted(self.keys, keys)
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(width) - width)
        self.width, self.keys = np.insert(self.width, at, width), np.insert(self.keys, at, keys)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, each followed by ``end_id``, and the number for each text."""
        words = split_words(texts, lower=True)
        kinds = _KIND[words.data]
        cut = np.flatnonzero(_PARTS[kinds[:-1], kinds[1:]]) + 1
        cut = cut[~np.isin(cut, words.doc_from, assume_unique=False)]
        words.start, words.end = np.sort(np.concatenate([words.start, cut])), np.sort(np.concatenate([words.end, cut]))
        words.first = np.searchsorted(words.start, words.doc_from)
        distinct, sample, kind = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.keys) > _REMEMBERED:
            self._forget()
        new = np.searchsorted(self.keys, distinct, "right") == np.searchsorted(self.keys, distinct)
        if new.any():
            raw = words.data.tobytes()
            at = sample[new]
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(words.start[at].tolist(), words.end[at].tolist())])
        part = np.searchsorted(self.keys, distinct)[kind]
        width, begin = self.width[part], self.begin[part]
        before = np.concatenate([[0], np.cumsum(width)])
        sizes = np.diff(before[words.first]) + 1
        doc = np.repeat(np.arange(len(words)), words.counts)
        out = np.full(int(sizes.sum()), end_id, np.uint32)
        place = np.repeat(before[:-1] + doc, width) + np.arange(int(width.sum())) - np.repeat(before[:-1], width)
        out[place] = self.ids[np.repeat(begin - before[:-1], width) + np.arange(int(width.sum()))]
        special = [i for i, t in enumerate(texts.to_pylist()) if "<|" in t]
        if special:
            pieces = np.split(out, np.cumsum(sizes)[:-1])
            for i, e in zip(special, self.tokenizer.encode_batch_fast([texts[i].as_py() for i in special], add_special_tokens=False)):
                pieces[i] = np.array([*e.ids, end_id], np.uint32)
            sizes, out = np.fromiter(map(len, pieces), np.int64, len(pieces)), np.concatenate(pieces)
        return out, sizes


def _encoder(definition: str, folder: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file's content, made once for all shards of a folder."""
    held = worker_memory(folder)
    if "encoder" not in held:
        import tempfile

        with tempfile.NamedTemporaryFile("w", suffix=".json", encoding="utf-8") as file:
            file.write(definition)
            file.flush()
            held["encoder"] = WordEncoder(file.name)
    return held["encoder"]


def _open(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def _write(folder: str, sent, end_id: int, kind: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value, folder)
        store, root = _open(folder)
        shard = TaskContext.get().partitionId()
        keys, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        with store.open_output_stream(f"{root}/{shard:06d}.ids") as payload:
            for batch in batches:
                keys.append(batch.column(0).to_numpy())
                for _, _, texts in column_slices(batch.column(1)):
                    ids, size = encoder.encode(texts, end_id)
                    payload.write(ids.astype(kind).tobytes())
                    sizes.append(size)
        rows, counts = np.concatenate(keys), np.concatenate(sizes)
        distinct, first, times = np.unique(rows, return_index=True, return_counts=True)
        index = PerfectIndex.build(distinct.view(np.uint64))
        order = np.argsort(index.slots(distinct.view(np.uint64)))
        held = io.BytesIO()
        np.savez(held, sizes=index.sizes, words=index.words, ranks=index.ranks, prints=fingerprints(distinct.view(np.uint64))[order],
                 first=first[order], times=times[order], begin=np.concatenate([[0], np.cumsum(counts)]), rows=rows)
        with store.open_output_stream(f"{root}/{shard:06d}.npz") as file:
            file.write(held.getvalue())
        last = rows[-1:].tolist() or [None]
        yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), *(pa.array([n], pa.int64()) for n in (len(rows), counts.sum(), *last))],
                                         names=["shard", "n_rows", "n_ids", "last_key"])
    return run


def write_shards(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, n_shards: int | None = None) -> DataFrame:
    """Write the ids of ``documents(doc_id, text, ...)`` to ``folder`` in ascending ``doc_id`` order.

    Returns ``shard, n_rows, n_ids, last_key`` of each shard once all are written. Every
    document ends with ``end_id``; null texts are empty. Rows that repeat a key
    lie side by side, ordered by text; rows without a key come first. A task that
    runs again writes the same files again. ``folder`` is a URI or an absolute
    path that all executors reach; ``tokenizer_file`` is read on the driver and
    must be a tokenizer as :class:`WordEncoder` describes.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast(file.read())
    from tokenizers import Tokenizer

    kind = "<u2" if max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/kind") as file:
        file.write(kind.encode())
    n_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("doc_id"), "text")
    ordered = rows.repartitionByRange(n_shards, "doc_id").sortWithinPartitions("doc_id", "text")
    shards = materialize(spark, ordered.mapInArrow(_write(folder, sent, end_id, kind), "shard int, n_rows long, n_ids long, last_key long"),
                         "token-shards")
    filled = shards.where("n_rows > 0").select("shard", "last_key").orderBy("shard").toArrow()       # one row a shard
    held = io.BytesIO()
    np.savez(held, shard=filled["shard"].to_numpy(), last=filled["last_key"].to_numpy())
    with store.open_output_stream(f"{root}/keys.npz") as file:
        file.write(held.getvalue())
    return shards


class Shard:
    """One shard, opened for reading."""

    def __init__(self, folder: str, shard: int) -> None:
        self.store, root = _open(folder)
        self.path = f"{root}/{shard:06d}.ids"
        with self.store.open_input_stream(f"{root}/kind") as file:
            self.kind = np.dtype(file.read().decode())
        with self.store.open_input_stream(f"{root}/{shard:06d}.npz") as file:
            held = np.load(io.BytesIO(file.read()))
        self.index = PerfectIndex(held["sizes"], held["words"], held["ranks"])
        self.prints, self.first, self.times, self.begin, self.rows = (held[k] for k in ("prints", "first", "times", "begin", "rows"))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and number of rows of each int64 key; 0 rows if the shard lacks it."""
        slots = self.index.slots(keys.view(np.uint64))
        if not len(self.prints):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        known = (slots >= 0) & (self.prints[slots] == fingerprints(keys.view(np.uint64)))
        return np.where(known, self.first[slots], 0), np.where(known, self.times[slots], 0)

    def ids(self, first: int, last: int) -> Iterator[np.ndarray]:
        """Token ids of the rows from ``first`` up to ``last``."""
        with self.store.open_input_file(self.path) as file:
            file.seek(int(self.begin[first]) * self.kind.itemsize)
            for size in np.diff(self.begin[first:last + 1]).tolist():
                yield np.frombuffer(file.read(size * self.kind.itemsize), self.kind)


class TokenStore:
    """Token ids of documents by key, over all shards of a folder."""

    def __init__(self, folder: str, open_shards: int = 16) -> None:
        store, root = _open(folder)
        with store.open_input_stream(f"{root}/keys.npz") as file:
            held = np.load(io.BytesIO(file.read()))
        self.shards, self.last = held["shard"], held["last"]
        self._shard = lru_cache(open_shards)(lambda shard: Shard(folder, shard))

    def ids(self, key: int) -> list[np.ndarray]:
        """Ids of each row stored under ``key``; none if it isn't there."""
        at = int(np.searchsorted(self.last, key))
        if at == len(self.last) or key == NO_KEY:
            return []
        shard = self._shard(int(self.shards[at]))
        (first,), (times,) = shard.find(np.array([key], np.int64))
        return list(shard.ids(int(first), int(first + times))) if times else []


def _digests(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                opened = Shard(folder, shard)
                distinct = np.unique(opened.rows)
                first, times = opened.find(distinct)
                if times.sum() != len(opened.rows):
                    raise ValueError(f"shard {shard}: the index misses rows")
                order = np.argsort(first)
                keys = np.repeat(distinct[order], times[order])
                sums = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in opened.ids(0, len(keys))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=keys == NO_KEY), pa.array(base + opened.begin[:-1]), pa.array(np.diff(opened.begin)),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return run


def shard_digests(shards: DataFrame, folder: str) -> DataFrame:
    """Read shards back: ``doc_id, start, n_tokens, ids_crc32`` of every row.

    ``start`` counts the ids of all rows before; the checksum is over the ids as
    little-endian unsigned 32-bit integers. Each row is found through the index.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)      # one row a shard
    based = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    spread = based.repartitionByRange(max(1, shards.count()), "shard")
    return spread.mapInArrow(_digests(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_digests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the token ids of every row of ``documents`` to shards and read them back."""
    folder = scratch_dir(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = write_shards(spark.read.parquet(f"{table_dir}/documents.parquet"), folder, tokenizer, end_id=2)
    return shard_digests(shards, folder)
