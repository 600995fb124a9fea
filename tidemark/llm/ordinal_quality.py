"""Quality classifier: cumulative-link regression on graded ratings.

One weight per hashed text feature is shared by all grades, and ordered
thresholds part the grades on the line of scores: P(grade > k) =
sigmoid(score - threshold[k]). A document is selected by its tail probability,
the chance of the best grade.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import column_slices, mix, sorted_distinct, split_words

BUCKETS = 1 << 18
#: Rated documents that the fit reads at most; those with the least hashed ids are taken.
MAX_RATED = 20_000

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 0x80) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_BLANK = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])


@dataclass(frozen=True)
class GradeModel:
    """Feature weights and ascending thresholds; without thresholds there was nothing to learn from."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) of each score, a column for each k."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _features(texts: pa.Array) -> list[np.ndarray]:
    """Distinct feature buckets of each document.

    Features are the lower-cased words, runs of punctuation with how common
    they are among the words (in powers of four), and the share of distinct words.
    """
    words = split_words(texts, lower=True, separators=~_LETTER)
    marks = split_words(texts, separators=_LETTER | _BLANK)
    word_h, mark_h = words.hashes(), mix(marks.hashes() + np.uint64(1))
    out = []
    for i in range(len(words)):
        own = sorted_distinct(word_h[words.first[i]:words.first[i + 1]])
        n = max(1, words.first[i + 1] - words.first[i])
        runs, times = np.unique(mark_h[marks.first[i]:marks.first[i + 1]], return_counts=True)
        share = np.ceil(np.log2(np.minimum(times / n, 1)) / 2).astype(np.int64)
        extra = np.array([int(8 * len(own) / n), 100 + int(np.log2(n))], np.uint64)
        found = np.concatenate([own, mix(runs ^ share.view(np.uint64)), mix(extra + np.uint64(77))])
        out.append(sorted_distinct(found % np.uint64(BUCKETS)).astype(np.int32))
    return out


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    return np.array([weights[f].sum() for f in _features(texts)])


def _feature_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, texts in column_slices(batch.column("text")):
            packed = pa.array([f.tobytes() for f in _features(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("grade").slice(a, b - a), packed], names=["grade", "features"])


def fit_arrays(features: list[np.ndarray], grades: np.ndarray, n_grades: int, passes: int = 120, decay: float = 3e-4) -> GradeModel:
    """Fit shared weights and ordered thresholds by full-batch Adam on the ordinal log loss."""
    sizes = np.fromiter(map(len, features), np.int64, len(features))
    flat, first = np.concatenate(features), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    w = np.zeros(BUCKETS)
    share = np.array([((grades > k).sum() + 1) / (len(grades) + 2) for k in range(n_grades - 1)])
    cut = np.log((1 - share) / share)
    # the first threshold and the logs of the gaps between thresholds are free
    t = np.concatenate([cut[:1], np.log(np.maximum(np.diff(cut), 1e-2))])
    state = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(t), np.zeros_like(t)]
    rows = np.arange(len(grades))
    for step in range(1, passes + 1):
        gaps = np.exp(t[1:])
        cuts = np.concatenate([t[:1], t[0] + np.cumsum(gaps)])
        above = _sigmoid(np.add.reduceat(w[flat], first)[:, None] - cuts)
        edges = np.concatenate([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))], axis=1)
        chance = np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-12)
        slope = edges * (1 - edges)
        by_cut = np.zeros_like(edges)
        by_cut[rows, grades] = slope[rows, grades] / chance
        by_cut[rows, grades + 1] -= slope[rows, grades + 1] / chance
        by_cut = by_cut[:, 1:-1] / len(rows)      # d log chance / d (score - cut)
        g_w = decay * w - np.bincount(flat, np.repeat(by_cut.sum(axis=1), sizes), BUCKETS)
        g_cut = by_cut.sum(axis=0)
        g_t = np.concatenate([[g_cut.sum()], gaps * np.cumsum(g_cut[:0:-1])[::-1]])
        for x, g, i, rate in ((w, g_w, 0, 0.05), (t, g_t, 2, 0.05)):
            state[i] += 0.1 * (g - state[i])
            state[i + 1] += 0.01 * (g * g - state[i + 1])
            x -= rate * (state[i] / (1 - 0.9 ** step)) / (np.sqrt(state[i + 1] / (1 - 0.99 ** step)) + 1e-8)
    return GradeModel(w, np.concatenate([t[:1], t[0] + np.cumsum(np.exp(t[1:]))]))


def fit(documents: DataFrame, ratings: DataFrame, n_grades: int, max_rated: int = MAX_RATED) -> GradeModel:
    """Fit on ``documents(doc_id, text)`` rated in ``ratings(doc_id, grade)``, grades 0 to ``n_grades - 1``.

    At most ``max_rated`` ids are read. Ratings that are null, out of range or
    without a document don't count; of several ratings of an id the least does.
    With no rating left the model has no thresholds.
    """
    rated = ratings.where(F.col("grade").between(0, n_grades - 1) & F.col("doc_id").isNotNull())
    rated = rated.groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
    found = rows.mapInArrow(_feature_rows, "grade int, features binary").toArrow()
    if not found.num_rows:
        return GradeModel(np.zeros(BUCKETS), np.zeros(0))
    # the same order every time, whichever task ends first
    found = found.sort_by([("features", "ascending"), ("grade", "ascending")])
    features = [np.frombuffer(x.as_py(), np.int32) for x in found["features"]]
    return fit_arrays(features, found["grade"].to_numpy().astype(np.int64), n_grades)


def _judge(model: GradeModel, texts: pa.Array, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected grade, tail probability and verdict of each text."""
    scores = _scores(texts, model.weights)
    if not len(model.thresholds):
        return np.full(len(scores), np.nan), np.full(len(scores), np.nan), np.ones(len(scores), bool)
    tails = model.tails(scores)
    return tails.sum(axis=1), tails[:, -1], tails[:, -1] >= least


def grade(documents: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """Grade ``documents(doc_id, text, ...)``: ``doc_id, expected_grade, tail_probability, kept``.

    Null texts count as empty. With a model that had no ratings the grade and
    the probability are NaN and every document is kept. Other columns are ignored.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in column_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *map(pa.array, _judge(sent.value, texts, least))],
                    names=["doc_id", "expected_grade", "tail_probability", "kept"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, expected_grade double, tail_probability double, kept boolean")


def keep_graded(documents: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that :func:`grade` keeps, with all their columns."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in column_slices(batch.column(at)):
                yield batch.slice(a, b - a).filter(pa.array(_judge(sent.value, texts, least)[2]))

    return documents.mapInArrow(run, documents.schema)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from quality and toxicity labels: 0 toxic, 1 poor, 2 good; no grade without a quality label."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def fit_labelled(spark: SparkSession, documents: DataFrame, table_dir: str) -> GradeModel:
    """Fit three grades on the rows of ``documents`` that the ``labels`` table covers."""
    return fit(documents, ratings_from_labels(spark.read.parquet(f"{table_dir}/labels.parquet")), 3)


def document_grades(spark: SparkSession, table_dir: str) -> DataFrame:
    """Expected grade and chance of the best grade of every row of ``documents``."""
    documents = spark.read.parquet(f"{table_dir}/documents.parquet")
    return grade(documents, fit_labelled(spark, documents, table_dir))
