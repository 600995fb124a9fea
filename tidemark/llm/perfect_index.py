"""Minimal perfect hash of 64-bit keys, built and read in numpy.

Keys hash into a bit array of about their number; those that land alone set
their bit, the others go on to the next, smaller array. The rank of a key's bit
among all bits is its slot, so n keys fill slots 0 to n - 1. The bits lie in
words of 64 with the rank at which each word begins, about 6 bits a key in all,
so a lookup reads one word a level however many keys there are. Keys that were never added hit arbitrary slots; a fingerprint kept there
tells them apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidemark.llm.text import mix

_LOAD = 1.5


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key that don't depend on its slot."""
    return (mix(mix(keys) ^ np.uint64(0x5bd1e995)) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectIndex:
    sizes: np.ndarray   # bits of each level
    words: np.ndarray   # all levels' bits, lowest first, in words of 64
    ranks: np.ndarray   # set bits before each word

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectIndex:
        """Index distinct uint64 ``keys``."""
        sizes, levels = [], []
        while len(keys):
            sizes.append(int(_LOAD * len(keys)) + 1)
            at = _places(keys, len(sizes) - 1, sizes[-1])
            alone = np.bincount(at, minlength=sizes[-1]) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        flags = np.concatenate([*levels, np.zeros(-sum(sizes) % 64, bool)])
        words = np.packbits(flags, bitorder="little").view("<u8")
        counts = np.bitwise_count(words).astype(np.int64)
        return cls(np.array(sizes, np.int64), words, np.cumsum(counts) - counts)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 where no level has its bit."""
        out = np.full(len(keys), -1, np.int64)
        todo, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            if not len(todo):
                break
            at = base + _places(keys[todo], level, size)
            word, bit = self.words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            hit = (word & bit) != 0
            out[todo[hit]] = (self.ranks[at >> 6] + np.bitwise_count(word & (bit - np.uint64(1))))[hit]
            todo, base = todo[~hit], base + size
        return out
