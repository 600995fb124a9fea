"""Main text of HTML pages by a recurrent block labeller.

A bidirectional LSTM reads the vectors of a page's blocks (see ``html_blocks``)
from both ends, so each block is judged with the whole page as its context.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.html_blocks import VECTOR_SIZE, block_vectors, page_blocks
from tidemark.llm.page_layouts import MAIN, labelled_page

HIDDEN = 32
#: Generated pages that the labeller learns from.
TRAINING_PAGES = 4_000
#: A block is main text down to log odds of ``-MARGIN``: losing text is worse than keeping a stray line.
MARGIN = 1
_BATCH = 256

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, mask: np.ndarray, w: Weights, side: str) -> tuple[np.ndarray, list]:
    """LSTM over steps x batch x vector; a masked step hands on its state. Returns states and what training needs."""
    steps, n, _ = x.shape
    h, c = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
    read = x @ w[f"x{side}"] + w[f"b{side}"]
    out, tape = np.empty((steps, n, HIDDEN), np.float32), []
    for t in range(steps):
        gates = read[t] + h @ w[f"h{side}"]
        i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN:])
        m = mask[t][:, None]
        new = f * c + i * g
        peak = np.tanh(new)
        tape.append((h, c, i, f, o, g, peak, m))
        h, c = m * o * peak + (1 - m) * h, m * new + (1 - m) * c
        out[t] = h
    return out, tape


def _back(x: np.ndarray, d_out: np.ndarray, tape: list, w: Weights, side: str, grads: Weights) -> None:
    """Add the gradients of one direction's weights."""
    d_h, d_c = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
    d_read = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, peak, m = tape[t]
        d_h = d_h + d_out[t]
        inner = m * d_h
        d_new = m * d_c + inner * o * (1 - peak * peak)
        d_gates = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f), inner * peak * o * (1 - o), d_new * i * (1 - g * g)], 1)
        grads[f"h{side}"] += h.T @ d_gates
        d_read[t] = d_gates
        d_h = (1 - m) * d_h + d_gates @ w[f"h{side}"].T
        d_c = (1 - m) * d_c + d_new * f
    grads[f"x{side}"] += np.tensordot(x, d_read, ((0, 1), (0, 1)))
    grads[f"b{side}"] += d_read.sum((0, 1))


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), VECTOR_SIZE), np.float32), np.zeros((steps, len(pages)), np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, 1
    return x, mask


def _logits(x: np.ndarray, mask: np.ndarray, w: Weights) -> tuple[np.ndarray, tuple]:
    ahead, tape_a = _run(x, mask, w, "a")
    behind, tape_b = _run(x[::-1], mask[::-1], w, "b")
    both = np.concatenate([ahead, behind[::-1]], 2)
    return both @ w["out"] + w["bias"], (both, tape_a, tape_b)


def loss_gradients(x: np.ndarray, mask: np.ndarray, y: np.ndarray, w: Weights) -> tuple[float, Weights]:
    """Mean log loss of the labels ``y`` (steps x batch) over real blocks, and its gradients."""
    z, (both, tape_a, tape_b) = _logits(x, mask, w)
    p, n = _sigmoid(z), mask.sum()
    d = (mask * (p - y) / n).astype(np.float32)
    grads = {k: np.zeros_like(v) for k, v in w.items()}
    grads["out"], grads["bias"] = np.tensordot(both, d, ((0, 1), (0, 1))), np.array([d.sum()], np.float32)
    d_both = d[..., None] * w["out"]
    _back(x, d_both[..., :HIDDEN], tape_a, w, "a", grads)
    _back(x[::-1], d_both[::-1, :, HIDDEN:], tape_b, w, "b", grads)
    return float((mask * np.logaddexp(0, np.where(y > 0, -z, z))).sum() / n), grads


def first_weights(seed: int = 1) -> Weights:
    rng = np.random.default_rng(seed)
    w = {}
    for side in "ab":
        w[f"x{side}"] = rng.normal(0, VECTOR_SIZE ** -0.5, (VECTOR_SIZE, 4 * HIDDEN)).astype(np.float32)
        w[f"h{side}"] = rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
        w[f"b{side}"] = np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN)
    return w | {"out": rng.normal(0, 0.1, 2 * HIDDEN).astype(np.float32), "bias": np.zeros(1, np.float32)}


def labelled_vectors(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Block vectors and labels of a generated page."""
    blocks = page_blocks(labelled_page(seed))
    labels = np.array([b.text.startswith(MAIN) for b in blocks], np.float32)
    for b in blocks:
        b.text = b.text.replace(MAIN, "")
    return block_vectors(blocks), labels


@lru_cache(1)
def train(n_pages: int = TRAINING_PAGES, passes: int = 9, rate: float = 6e-3) -> Weights:
    """Fit the labeller on generated pages by Adam; takes about half a minute, once a process."""
    pages = sorted((p for p in map(labelled_vectors, range(n_pages)) if len(p[0])), key=lambda p: len(p[0]))
    batches = [pages[i:i + 64] for i in range(0, len(pages), 64)]
    w, rng, step = first_weights(), np.random.default_rng(2), 0
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for _ in range(passes):
        for k in rng.permutation(len(batches)):
            x, mask = _padded([p for p, _ in batches[k]])
            y = np.zeros_like(mask)
            for i, (_, labels) in enumerate(batches[k]):
                y[:len(labels), i] = labels
            _, grads = loss_gradients(x, mask, y, w)
            step += 1
            pace = rate * min(1, 2 - 2 * step / (passes * len(batches)) + 0.05)
            for name, g in grads.items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                w[name] -= pace * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-7)
    return w


def label_pages(pages: list[np.ndarray], w: Weights) -> list[np.ndarray]:
    """Whether each block of each page is main text."""
    out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
    while order:
        # pages of like length go together, fewer of them the longer they are
        some = order[-max(1, min(_BATCH, 20_000 // len(pages[order[-1]]))):]
        del order[-len(some):]
        x, mask = _padded([pages[i] for i in some])
        z, _ = _logits(x, mask, w)
        for k, i in enumerate(some):
            out[i] = z[:len(pages[i]), k] > -MARGIN
    return out


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Main text of ``pages(page_id, url, html, ...)``: ``page_id, url, text, n_chars, n_blocks, n_main``.

    Blocks labelled as main text are joined in page order by a blank line, with
    character references decoded and white space in a block folded. Null, empty
    and tag-only pages have an empty text. Rows are read one by one, so repeats
    stay; other columns are ignored.
    """
    sent = pages.sparkSession.sparkContext.broadcast(weights or train())
    names = ["page_id", "url", "text", "n_chars", "n_blocks", "n_main"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, _BATCH):
                part = batch.slice(a, _BATCH)
                blocks = [page_blocks(p or "") for p in part.column(2).to_pylist()]
                main = label_pages([block_vectors(b) for b in blocks], sent.value)
                texts = ["\n\n".join(b.text for b, keep in zip(own, kept) if keep) for own, kept in zip(blocks, main)]
                counts = [list(map(len, texts)), list(map(len, blocks)), [int(m.sum()) for m in main]]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()),
                                                  *(pa.array(c, pa.int64()) for c in counts)], names=names)

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long, n_blocks long, n_main long")


def page_main_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(spark.read.parquet(f"{table_dir}/pages.parquet"))
