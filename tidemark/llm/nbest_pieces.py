"""SentencePiece encoding with N-best segmentations, and decoding.

All ways to cut a text into vocabulary pieces form a lattice. The forward pass
gives the best score up to every place; walking back from the end, A* uses
these scores as exact estimates of what is left, so it completes segmentations
in order of score and never follows a worse one.

No piece crosses from a character to a following space or newline, so the
lattice of a text is a chain of small lattices, one for each word with the space
before it. The forward pass runs over all distinct words of a batch at once in
numpy; A* runs on the few words whose second-best cut costs a text least, and
their alternatives combine into those of the text.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import column_slices, mix, split_words

SPACE = "▁"
N_BEST = 4
#: Stands for a SPACE character of the text itself, which only byte pieces can encode.
_OWN_MARK = 0x110000
_CHUNK = 10_000
#: Words whose cuts a worker keeps for later texts.
_REMEMBERED = 250_000
_SLICE_BYTES = 2 << 20
_BREAKS = np.isin(np.arange(256), [0x20, 0x0A])


@dataclass
class Cuts:
    """Best cuts of many words by sorted word key: ``ids[begin:begin + width]`` of each."""

    keys: np.ndarray
    begin: np.ndarray
    width: np.ndarray
    loss: np.ndarray        # score that the second-best cut loses
    ids: np.ndarray

    def joined(self, other: Cuts) -> Cuts:
        keys = np.concatenate([self.keys, other.keys])
        order = np.argsort(keys, kind="stable")
        return Cuts(keys[order], np.concatenate([self.begin, other.begin + len(self.ids)])[order],
                    np.concatenate([self.width, other.width])[order], np.concatenate([self.loss, other.loss])[order],
                    np.concatenate([self.ids, other.ids]))


def _no_cuts() -> Cuts:
    return Cuts(np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(2)), np.zeros(0), np.zeros(0, np.int32))


@dataclass
class PieceModel:
    """Pieces of a SentencePiece vocabulary with byte fallback, ready for lattices.

    Scores are log probabilities by Zipf's law over the order of the pieces:
    vocabularies built by merging list their pieces from common to rare and
    hold no probabilities of their own.
    """

    keys: np.ndarray        # sorted hashes of the pieces' characters
    ids: np.ndarray
    scores: np.ndarray
    by_byte: np.ndarray     # id of each byte piece
    byte_score: float
    longest: int
    spelled: list[bytes]    # UTF-8 of each id, spaces for SPACE
    filter: np.ndarray = field(repr=False)
    named: dict[str, tuple[int, float]] = field(repr=False)
    known: dict = field(default_factory=dict, repr=False)
    cuts: Cuts = field(default_factory=_no_cuts, repr=False)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        texts, ids, spelled, by_byte = [], [], [], np.zeros(256, np.int32)
        for i in range(sp.vocab_size()):
            piece = sp.id_to_piece(i)
            spelled.append(b"" if sp.is_control(i) or sp.is_unknown(i) else piece.replace(SPACE, " ").encode())
            if sp.is_byte(i):
                spelled[i] = bytes([int(piece[3:5], 16)])
                by_byte[int(piece[3:5], 16)] = i
            elif spelled[i]:
                if re.search(f"[^{SPACE}]{SPACE}|\n", piece):
                    raise ValueError(f"piece {piece!r} crosses a word boundary")
                texts.append(piece)
                ids.append(i)
        if not by_byte.all():
            raise ValueError("the vocabulary has no byte pieces")
        keys = np.zeros(len(texts), np.uint64)
        for n in range(max(map(len, texts))):
            at = [i for i, t in enumerate(texts) if len(t) > n]
            keys[at] = mix(keys[at] + np.array([ord(texts[i][n]) + 1 for i in at], np.uint64))
        logs = -np.log(np.arange(len(texts)) + 2.7)
        logs -= np.log(np.exp(logs).sum())
        order = np.argsort(keys)
        seen = np.zeros(1 << 22, bool)
        seen[(keys & np.uint64((1 << 22) - 1)).astype(np.int64)] = True
        return cls(keys[order], np.array(ids, np.int32)[order], logs[order], by_byte, float(logs.min()) - 1,
                   max(map(len, texts)), spelled, seen, dict(zip(texts, zip(ids, logs.tolist()))))

    def edges(self, chars: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1: id and score of the piece at every character, -inf if there is none.

        ``left`` counts the characters from each one to the end of its word.
        """
        h = np.zeros(len(chars), np.uint64)
        for n in range(min(self.longest, int(left.max(initial=0)))):
            inside = np.flatnonzero(left > n)
            h[inside] = mix(h[inside] + chars[inside + n].astype(np.uint64) + np.uint64(1))
            ids, scores = np.full(len(chars), -1, np.int32), np.full(len(chars), -np.inf)
            maybe = inside[self.filter[(h[inside] & np.uint64((1 << 22) - 1)).astype(np.int64)]]
            at = np.minimum(np.searchsorted(self.keys, h[maybe]), len(self.keys) - 1)
            hit = self.keys[at] == h[maybe]
            ids[maybe[hit]], scores[maybe[hit]] = self.ids[at[hit]], self.scores[at[hit]]
            if n == 0:
                alone = np.flatnonzero(ids < 0)
                width = 1 + (chars[alone] > 0x7F) + (chars[alone] > 0x7FF) + (chars[alone] > 0xFFFF)
                scores[alone] = self.byte_score * np.where(chars[alone] == _OWN_MARK, 3, width)
            yield ids, scores

    def bytes_of(self, char: int) -> list[int]:
        text = SPACE if char == _OWN_MARK else chr(char)
        return self.by_byte[list(text.encode())].tolist()


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words and the number in each; only a leading SPACE is one."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    first = np.cumsum(sizes) - sizes
    lead = np.zeros(len(chars), bool)
    lead[first] = True
    chars[(chars == ord(SPACE)) & ~lead] = _OWN_MARK
    return chars, sizes


def best_cuts(model: PieceModel, words: list[str]) -> tuple[list[list[int]], np.ndarray]:
    """Best piece ids of each word, and what its second-best cut loses in score (inf without one).

    Words hold neither spaces nor newlines, except for a leading SPACE.
    """
    chars, sizes = _characters(words)
    order = np.argsort(-sizes, kind="stable")
    first = np.cumsum(sizes) - sizes
    left = np.repeat(first + sizes, sizes) - np.arange(len(chars))
    edges = list(model.edges(chars, left))
    node = first + np.arange(len(words))           # a word of n characters has n + 1 places
    forward = np.full(len(chars) + len(words), -np.inf)
    back, rear = np.zeros(len(forward), np.int64), forward.copy()
    forward[node] = 0.0
    rear[node + sizes] = 0.0
    by_size = -sizes[order]
    for t in range(1, int(sizes.max(initial=0)) + 1):
        active = order[:np.searchsorted(by_size, -t, "right")]
        here, char = node[active] + t, first[active] + t
        there = node[active] + sizes[active] - t
        start = first[active] + sizes[active] - t
        for n in range(1, min(t, len(edges)) + 1):
            score = forward[here - n] + edges[n - 1][1][char - n]
            better = score > forward[here]
            forward[here[better]], back[here[better]] = score[better], n
            rear[there] = np.maximum(rear[there], edges[n - 1][1][start] + rear[there + n])
    places = np.arange(len(chars)) + np.repeat(np.arange(len(words)), sizes)
    taken = np.zeros(len(chars), np.int64)          # length of the best cut's piece that starts here
    at, base = node + sizes, np.arange(len(words))
    while len(at):
        n = back[at]
        at = at - n
        taken[at - base] = n
        more = at > node[base]
        at, base = at[more], base[more]
    second = np.full(len(words), -np.inf)
    for n, (_, scores) in enumerate(edges, 1):
        fits = np.flatnonzero((scores > -np.inf) & (taken != n))
        through = forward[places[fits]] + scores[fits] + rear[places[fits] + n]
        np.maximum.at(second, places[fits] - fits, through)
    starts = np.flatnonzero(taken)
    ids = np.stack([e[0] for e in edges])[taken[starts] - 1, starts].tolist() if edges else []
    cuts, bounds = [], np.searchsorted(starts, np.append(first, len(chars)))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = ids[a:b]
        if -1 in own:
            own = [p for i, x in zip(range(a, b), own) for p in ([x] if x >= 0 else model.bytes_of(int(chars[starts[i]])))]
        cuts.append(own)
    return cuts, forward[node + sizes] - second


def _cuts_of(model: PieceModel, keys: np.ndarray, words: list[str]) -> Cuts:
    found, losses = [], []
    for a in range(0, len(words), _CHUNK):
        some, lost = best_cuts(model, words[a:a + _CHUNK])
        found += some
        losses.append(lost)
    width = np.fromiter(map(len, found), np.int64, len(found))
    ids = np.fromiter(chain.from_iterable(found), np.int32, int(width.sum()))
    return Cuts(keys, np.cumsum(width) - width, width, np.concatenate(losses), ids)


def n_best(model: PieceModel, word: str, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best cuts of a word as (score lost against the best, piece ids), best first."""
    if (word, n) in model.known:
        return model.known[word, n]
    text = word[:1] + word[1:].replace(SPACE, "\n")     # as no piece has a newline, such a character falls to bytes
    size = len(text)
    forward, ends = [0.0], [[]]                         # ends[j]: the pieces that end at j, as (length, id, score)
    for j in range(1, size + 1):
        own = [(k, *model.named[text[j - k:j]]) for k in range(1, min(j, model.longest) + 1) if text[j - k:j] in model.named]
        if not own or own[0][0] > 1:
            own.append((1, -1, model.byte_score * len((SPACE if text[j - 1] == "\n" else text[j - 1]).encode())))
        ends.append(own)
        forward.append(max(forward[j - k] + score for k, _, score in own))
    found: list[tuple[float, list[int]]] = []
    # (estimate of the whole, order of arrival, place, score behind the place, pieces behind it)
    queue = [(-forward[size], 0, size, 0.0, ())]
    arrived = 1
    while queue and len(found) < n:
        whole, _, j, behind, pieces = heapq.heappop(queue)
        if j == 0:
            ids, at = [], 0
            while pieces:
                k, piece, pieces = pieces
                ids += [piece] if piece >= 0 else model.by_byte[list((SPACE if text[at] == "\n" else text[at]).encode())].tolist()
                at += k
            found.append((whole + forward[size], ids))
            continue
        for k, piece, score in ends[j]:
            heapq.heappush(queue, (-(forward[j - k] + score + behind), arrived, j - k, score + behind, (k, piece, pieces)))
            arrived += 1
    if len(model.known) > 20_000:
        model.known.clear()
    model.known[word, n] = found
    return found


def _alternatives(model: PieceModel, words: list[str], at: list[int], sizes: list[int], n: int) -> list[dict]:
    """Best segmentations of a text after the first, from its words with the cheapest second cuts.

    Each tells the score lost and its edits: ``length`` pieces from ``first`` on give way to ``ids``.
    """
    best: list[tuple[float, tuple]] = [(0.0, ())]
    for word, first, size in zip(words, at, sizes):
        cuts = n_best(model, word, n)
        grown = [(lost + more, edits if not k else (*edits, {"first": first, "length": size, "ids": ids}))
                 for lost, edits in best for k, (more, ids) in enumerate(cuts)]
        best = heapq.nsmallest(n, grown, key=lambda x: x[0])
    return [{"lost": lost, "edits": sorted(edits, key=lambda e: e["first"])} for lost, edits in best[1:]]


def encode_texts(model: PieceModel, texts: pa.Array, n: int) -> Iterator[tuple[np.ndarray, list[dict]]]:
    """Best piece ids and the next ``n - 1`` segmentations of each text of a slice."""
    words = split_words(texts, separators=_BREAKS)
    raw = words.data[:words.doc_from[-1]].tobytes()
    # gaps between words: their spaces but for the last, which goes with the word after it, and newlines
    begins = np.isin(words.start, words.doc_from)
    spaced = begins | (words.data[np.maximum(words.start - 1, 0)] == 0x20)
    keys = mix(words.hashes() + spaced.astype(np.uint64))
    distinct, sample, kind = np.unique(keys, return_index=True, return_inverse=True)

    def spelled(at: np.ndarray) -> list[str]:
        return [(SPACE if s else "") + raw[a:b].decode() for s, a, b in zip(
            spaced[at].tolist(), words.start[at].tolist(), words.end[at].tolist())]

    cuts = model.cuts if len(model.cuts.keys) < _REMEMBERED else _no_cuts()
    new = ~np.isin(distinct, cuts.keys, assume_unique=True)
    if new.any():
        cuts = model.cuts = cuts.joined(_cuts_of(model, distinct[new], spelled(sample[new])))
    kind = np.searchsorted(cuts.keys, distinct)[kind]
    plain = model.by_byte[0x20], model.by_byte[0x0A]
    width, begin, flat, loss = cuts.width, cuts.begin, cuts.ids, cuts.loss
    size = width[kind]
    # Bytes that no word takes become byte pieces: gap i lies before word i, and one more ends each text.
    docs, n_words = np.arange(len(words)), len(kind)
    place = np.arange(n_words) + np.repeat(docs, words.counts)
    last = words.first[1:] + docs
    gap_from, gap_to = np.zeros(n_words + len(words), np.int64), np.zeros(n_words + len(words), np.int64)
    gap_to[place], gap_to[last] = words.start - (spaced & ~begins), words.doc_from[1:]
    gap_from[words.first[:-1] + docs] = words.doc_from[:-1]
    follows = np.delete(np.arange(len(gap_from)), words.first[:-1] + docs)
    gap_from[follows] = words.end
    extra = gap_to - gap_from
    # the space that goes before every text is a piece of its own if no word follows it
    led = np.diff(words.doc_from).astype(bool) & _BREAKS[words.data[words.doc_from[:-1]]]
    lead = np.zeros(len(extra), np.int64)
    lead[words.first[:-1] + docs] = led
    after = np.zeros(len(extra), np.int64)
    after[place] = size
    start = np.cumsum(lead + extra + after) - after          # first piece of the word after each gap
    ids = np.full(int((lead + extra + after).sum()), plain[0], np.int32)
    ids[_ragged(start[place], size)] = flat[_ragged(begin[kind], size)]
    ids[_ragged(start - extra, extra)] = np.where(words.data[_ragged(gap_from, extra)] == 0x20, *plain)
    bounds = np.append(0, (start + after)[last])
    for d, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        lost = loss[kind[a:b]]
        cheap = np.argpartition(lost, n - 1)[:n - 1] if len(lost) >= n > 1 else np.arange(len(lost) if n > 1 else 0)
        cheap = a + cheap[np.isfinite(lost[cheap])]
        yield ids[bounds[d]:bounds[d + 1]], _alternatives(
            model, spelled(cheap), (start[place[cheap]] - bounds[d]).tolist(), size[cheap].tolist(), n)


def _ragged(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices ``first[i], first[i] + 1, ...`` of each run of ``size[i]``, one run after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


def decode_ids(model: PieceModel, ids: Iterable[int]) -> str:
    """Text of piece ids, without the space that encoding puts before every text."""
    return b"".join([model.spelled[i] for i in ids])[1:].decode("utf-8", "replace")


_ALTERNATIVES = "array<struct<lost: double, edits: array<struct<first: int, length: int, ids: array<int>>>>>"


def encode_pieces(documents: DataFrame, model_file: str, n: int = N_BEST) -> DataFrame:
    """Encode ``documents(doc_id, text, ...)``: ``doc_id, piece_ids, alternatives, restored``.

    ``piece_ids`` is the best segmentation of the whole text. ``alternatives``
    lists the next ``n - 1`` best, fewer if there are no more, as edits of it.
    ``restored`` tells that decoding gave the text back. Null texts count as
    empty and have no pieces. ``model_file`` is read on the driver. Rows are
    encoded one by one, so repeats stay; other columns are ignored.
    """
    sent = documents.sparkSession.sparkContext.broadcast(PieceModel.load(model_file))
    names = ["doc_id", "piece_ids", "alternatives", "restored"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        kind = pa.list_(pa.struct([("lost", pa.float64()), ("edits", pa.list_(pa.struct(
            [("first", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
        for batch in batches:
            for a, b, texts in column_slices(batch.column(1), _SLICE_BYTES):
                ids, others = zip(*encode_texts(model, texts, n))
                same = [decode_ids(model, i.tolist()) == t for i, t in zip(ids, texts.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(ids, pa.list_(pa.int32())), pa.array(others, kind), pa.array(same)], names=names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id long, piece_ids array<int>, alternatives {_ALTERNATIVES}, restored boolean")


def document_pieces(spark: SparkSession, table_dir: str) -> DataFrame:
    """Piece ids of every row of ``documents`` with its next-best segmentations."""
    import os

    return encode_pieces(spark.read.parquet(f"{table_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
