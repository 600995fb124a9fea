"""Word boundaries and 64-bit word hashes of whole text columns, in numpy.

The functions here run inside Spark tasks on Arrow columns. They find the words
of many documents at once in the column's UTF-8 buffer, so no per-word Python
objects are made. Every separator is an ASCII byte, and no byte of a longer
UTF-8 character is below 0x80, so splitting bytes splits code points alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_LONG_WORD = 64

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_MASK = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    h = h * _MIX
    h ^= h >> np.uint64(32)
    h *= _FOLD
    h ^= h >> np.uint64(29)
    return h


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order, by sorting: on 64-bit hashes that beats the hash table behind ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([values[:1] == values[:1], values[1:] != values[:-1]])]


@dataclass
class Words:
    """Words of consecutive documents: those of document i are ``first[i]:first[i+1]``."""

    data: np.ndarray     # UTF-8 bytes of all documents, 8 zero bytes after them
    doc_from: np.ndarray  # first byte of each document, and the end of the last
    start: np.ndarray    # first byte of each word
    end: np.ndarray      # byte after each word
    first: np.ndarray    # first word of each document, and the number of words

    def __len__(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """64-bit hash of each word; equal words have equal hashes."""
        length = self.end - self.start
        h = mix(length.astype(np.uint64))    # apart from the bytes, so that NUL characters at the end count
        window = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        todo = np.flatnonzero(length <= _LONG_WORD) if len(length) and length.max() > _LONG_WORD else slice(None)
        pos, rest = self.start[todo], length[todo]
        part = h[todo]
        out = np.arange(len(h))[todo]
        while len(pos):
            part = mix(part ^ (window[pos] & _MASK[np.minimum(rest, 8)]))
            h[out] = part
            more = rest > 8
            pos, rest, part, out = pos[more] + 8, rest[more] - 8, part[more], out[more]
        for i in np.flatnonzero(length > _LONG_WORD):
            digest = hashlib.blake2b(self.data[self.start[i]:self.end[i]], digest_size=8).digest()
            h[i] = int.from_bytes(digest, "little")
        return h


def column_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, pa.Array]]:
    """Cut a text column into runs of documents of about ``limit`` bytes; nulls become empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    a = 0
    while a < len(column):
        b = int(np.searchsorted(ends, (ends[a - 1] if a else 0) + limit, "right"))
        b = min(max(b, a + 1), len(column))
        yield a, b, column.slice(a, b - a)
        a = b


def split_words(column: pa.Array, lower: bool = False, separators: np.ndarray = _SPACE) -> Words:
    """Find the words of a slice made by :func:`column_slices`.

    ``separators`` flags the byte values that part words (default: space and
    0x09 to 0x0D); ``lower`` turns A-Z into a-z first.
    """
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    size = int(offsets[-1] - offsets[0]) if n else 0
    data = np.zeros(size + 8, np.uint8)
    if size:
        raw = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        data[:size] = _LOWER[raw] if lower else raw
    doc_from = offsets - offsets[0] if n else np.zeros(1, np.int64)
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~separators[data[:size]]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    # two documents may meet without a separator between them
    seam = doc_from[1:-1][inside[doc_from[1:-1]] & inside[doc_from[1:-1] + 1]] if n > 1 else doc_from[:0]
    opens[seam] = closes[seam] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(data, doc_from, start, end, np.searchsorted(start, doc_from))


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes of one document."""
    if len(h) < width:
        return h[:0]
    out = h[:len(h) - width + 1].copy()
    for k in range(1, width):
        out = mix(out) + h[k:len(h) - width + 1 + k]
    return mix(out)


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each document.

    A document of fewer than ``width`` words has its whole sequence as one
    shingle; one without words has none.
    """
    h = words.hashes()
    runs = window_hashes(h, width)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            yield sorted_distinct(runs[a:b - width + 1])
        elif b > a:
            yield window_hashes(h[a:b], b - a)
        else:
            yield h[:0]
