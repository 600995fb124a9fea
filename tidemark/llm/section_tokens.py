"""Token counts of the sections of a document, from one encoding of the whole.

Encoding sections apart would count tokens that the whole document doesn't have.
Here each document is encoded once, the character span of every token is joined
to the intervals of the sections, and a token that crosses a boundary goes to
the section that holds most of its characters, the earlier one at a tie.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import column_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ENCODINGS: dict[bytes, tuple] = {}


def _encoding(ranks: bytes) -> tuple:
    """The worker's encoding for a rank file's content, and the bytes in each of its tokens."""
    if ranks not in _ENCODINGS:
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        width = np.zeros(max(table.values()) + 1, np.int64)
        width[list(table.values())] = list(map(len, table))
        _ENCODINGS[ranks] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), width
    return _ENCODINGS[ranks]


def character_spans(text: bytes, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token and the one after its last, from the tokens' byte widths.

    A character whose bytes fall to several tokens is in the span of each.
    """
    heads = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    ends = np.cumsum(width)
    return heads[ends - width] - 1, heads[ends - 1]


def encode_whole(encoding, text: str, longest: int = 1 << 19) -> list[int]:
    """Token ids of a text of any kind.

    The encoder gives up on white space of about a million characters, so longer runs
    than ``longest`` are encoded in parts of that length. As it is a power of two, a
    run of one character has the same ids as in one piece.
    """
    ids, a = [], 0
    for run in re.finditer(rf"\s{{{longest + 1},}}", text) if len(text) > longest else ():
        for b in range(run.start() + longest, run.end(), longest):
            ids += encoding.encode_ordinary(text[a:b])
            a = b
    return ids + encoding.encode_ordinary(text[a:])


def allot(first: np.ndarray, last: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Section of each token span, -1 for tokens outside; sections ascend and don't overlap."""
    if not len(starts):
        return np.full(len(first), -1)
    own = np.searchsorted(ends, first, "right")
    inside = own < len(starts)
    own[~inside] = 0
    out = np.where(inside & (starts[own] < last), own, -1)
    for i in np.flatnonzero((out >= 0) & (last > ends[own])):
        most = 0
        for s in range(own[i], len(starts)):
            if starts[s] >= last[i]:
                break
            shared = min(ends[s], last[i]) - max(starts[s], first[i])
            if shared > most:
                most, out[i] = shared, s
    return out


def _line_ends(text: bytes) -> np.ndarray:
    """Character after each line with its newline."""
    raw = np.frombuffer(text, np.uint8)
    heads = np.cumsum((raw & 0xC0) != 0x80)
    ends = heads[np.flatnonzero(raw == 0x0A)]
    return ends if not len(raw) or raw[-1] == 0x0A else np.append(ends, heads[-1])


def _count(sent):
    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("n_tokens", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, widths = _encoding(sent.value)
        for batch in batches:
            for a, b, texts in column_slices(batch.column(1)):
                totals, outside, bounds, counts, sizes = [], [], [], [], [0]
                for text, given in zip(texts.to_pylist(), batch.column(2).slice(a, b - a).to_pylist()):
                    raw = text.encode()
                    first, last = character_spans(raw, widths[np.array(encode_whole(encoding, text), np.int64)])
                    if given is None:
                        ends = _line_ends(raw)
                        starts = np.concatenate([[0], ends])[:len(ends)]
                    else:
                        starts, ends = (np.array([s[k] for s in given], np.int64) for k in ("first", "last"))
                    own = np.bincount(allot(first, last, starts, ends) + 1, minlength=len(starts) + 1)
                    totals.append(len(first))
                    outside.append(int(own[0]))
                    counts.append(own[1:])
                    bounds.append((starts, ends))
                    sizes.append(sizes[-1] + len(starts))
                rows = [np.concatenate(x).astype(np.int64) for x in (*zip(*bounds), counts)]
                sections = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(
                    list(map(pa.array, rows)), fields=list(kind.value_type)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(totals, pa.int64()),
                                                  pa.array(outside, pa.int64()), sections], names=["doc_id", "n_tokens", "n_outside", "sections"])
    return run


def section_token_counts(documents: DataFrame, rank_file: str, sections: str | None = None) -> DataFrame:
    """Count the tokens of ``documents(doc_id, text, ...)`` by section.

    Returns ``doc_id, n_tokens, n_outside, sections`` with
    ``sections array<struct<first, last, n_tokens>>``; ``last`` is the character
    after the section. ``sections`` may name a column of such intervals,
    ascending and apart (``array<struct<first, last>>``); tokens outside of all
    count in ``n_outside``. Without the column, or where it is null, every line
    with its newline is a section. Null texts count as empty and have neither
    tokens nor lines. Rows that repeat a ``doc_id`` stay apart; other columns are
    ignored. ``rank_file`` is read on the driver.
    """
    with open(rank_file, "rb") as file:
        sent = documents.sparkSession.sparkContext.broadcast(file.read())
    given = F.col(sections) if sections else F.lit(None)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            given.cast("array<struct<first:bigint,last:bigint>>").alias("given"))
    return rows.mapInArrow(_count(sent), "doc_id long, n_tokens long, n_outside long, "
                                         "sections array<struct<first:bigint,last:bigint,n_tokens:bigint>>")


def document_line_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tokens of every line of every row of ``documents``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return section_token_counts(spark.read.parquet(f"{table_dir}/documents.parquet"), ranks)
