"""Blocks of an HTML page: their text, tag path and words, in page order."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np

PATH_SIZE = 128
WORD_SIZE = 128
#: Length of a block's vector: hashed path, hashed words and the log of their number.
VECTOR_SIZE = PATH_SIZE + WORD_SIZE + 1

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^<>"']|"[^"<]*"|'[^'<]*')*+|[^>]*)>"""
    r"""|(?P<text>[^<]+|<)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+|[0-9]+")
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements around a block that its path takes up, so that thousands of unclosed ones cost little.
_NEAR = 100
#: Elements whose content is never text of the page.
_SILENT_TAGS = frozenset("script style head title noscript template svg iframe object".split())
_RAW_TAGS = frozenset("script style title textarea iframe noscript".split())
#: A new element of the first kind ends an open one of the second, as browsers do.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}


@dataclass
class Block:
    text: str
    path: tuple[str, ...]   # tags around it, outermost first, each followed by the words of its class, id and role


@lru_cache(100_000)
def _step(tag: str, attrs: str) -> tuple[str, ...]:
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attrs)) if attrs else ""
    return (f"<{tag}>", *_WORD.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))


def page_blocks(page: str) -> list[Block]:
    """Texts between block-level tags with references decoded and white space folded; empty ones are left out."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    opened: Counter[str] = Counter()        # tags on the stack
    held: list[str] = []
    silent = linked = size = within_link = 0

    def flush() -> None:
        nonlocal linked, size
        text = "".join(held)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            path = tuple(w for tag, step in stack[-_NEAR:] if tag in _BLOCK_TAGS for w in step)
            blocks.append(Block(text, (*path, "linked") if 2 * linked > size else path))
        held.clear()
        linked = size = 0

    at = 0
    while found := _TOKEN.match(page, at):
        at = found.end()
        if (text := found["text"]) is not None:
            if not silent:
                held.append(text)
                size += len(text)
                linked += len(text) * (within_link > 0)
            continue
        if not (tag := found["tag"]):
            continue
        tag = tag.lower()
        if found["close"]:
            if not opened[tag]:
                continue
            depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag)
            if any(t in _BLOCK_TAGS for t, _ in stack[depth:]):
                flush()
            silent -= sum(t in _SILENT_TAGS for t, _ in stack[depth:])
            within_link -= sum(t == "a" for t, _ in stack[depth:])
            opened.subtract(t for t, _ in stack[depth:])
            del stack[depth:]
            continue
        if tag in _BLOCK_TAGS:
            flush()
            if gone := _end_open(stack, tag):
                silent -= sum(t in _SILENT_TAGS for t in gone)
                within_link -= gone.count("a")
                opened.subtract(gone)
        elif tag == "br":
            held.append(" ")
        if tag == "body":
            silent = 0
            stack = [s for s in stack if s[0] not in _SILENT_TAGS]
            opened = Counter(t for t, _ in stack)
        if tag in _VOID_TAGS or (found["attrs"] or "").endswith("/") and tag not in _BLOCK_TAGS:
            continue
        stack.append((tag, _step(tag, found["attrs"])))
        opened[tag] += 1
        silent += tag in _SILENT_TAGS
        within_link += tag == "a"
        if tag in _RAW_TAGS:
            end = re.compile(rf"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
    flush()
    return blocks


def _end_open(stack: list[tuple[str, tuple[str, ...]]], tag: str) -> list[str]:
    """Close what a new block element ends; returns the tags that went."""
    ends, gone = _ENDS.get(tag, ()), []
    for i in range(len(stack) - 1, -1, -1):
        name = stack[i][0]
        if name == "p" or name in ends:
            gone += [t for t, _ in stack[i:]]
            del stack[i:]
            if name != "p":
                break
        elif name in _BLOCK_TAGS:
            break
    return gone


@lru_cache(100_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH_SIZE, np.float32)
    for depth, word in enumerate(reversed(path)):
        h = zlib.crc32(word.encode())
        for turn in (0, 13):        # two signed places each, so that clashes of one can be told apart
            out[(h >> turn) % PATH_SIZE] += (1 if h >> (turn + 8) & 1 else -1) / (1 + 0.1 * depth)
    return out


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """The vector of each block."""
    if not blocks:
        return np.zeros((0, VECTOR_SIZE), np.float32)
    words = [b.text.lower().encode().split() for b in blocks]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    h = np.fromiter(map(zlib.crc32, chain.from_iterable(words)), np.int64, int(sizes.sum()))
    at = np.repeat(np.arange(len(blocks)) * WORD_SIZE, sizes) + h % WORD_SIZE
    hashed = np.bincount(at, 1 - 2 * (h >> 9 & 1), len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    hashed /= np.maximum(1, np.sqrt((hashed * hashed).sum(1)))[:, None]
    paths = np.stack([_path_vector(b.path) for b in blocks])
    return np.concatenate([paths, hashed, np.log1p(sizes)[:, None] / 3], 1, dtype=np.float32)
