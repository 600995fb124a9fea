"""Quality rules: multivariate outliers by minimum covariance determinant.

Each document has a few text statistics. For every language and source, centre
and covariance of the transformed statistics are estimated on the most central
three quarters of its documents: starting from medians, concentration steps
keep the documents nearest by Mahalanobis distance and estimate again, which
never raises the determinant. Documents far outside that estimate are rejected.
All estimates cover all documents, and only sums leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import column_slices, split_words, window_hashes
from tidemark.session import materialize

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
CORE = 0.75
STEPS = 4
#: Spread that a group has at least in each statistic of :func:`_transformed`, so that a
#: statistic that is 0 nearly everywhere doesn't make its smallest change an outlier.
LEAST_SPREAD = (1.0, 0.08, 0.5, 0.35, 0.06)
#: Documents that the least spread counts for in a group's covariance.
PRIOR_DOCUMENTS = 20
#: Chance that a document of a normal distribution is rejected.
TAIL = 1e-6

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _dup_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    seen, again = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            again += 1
        elif line.strip():
            seen.add(line)
    return again


def _repeat_words(hashes: np.ndarray) -> int:
    """Words inside runs of ``WINDOW`` words that occur at least twice."""
    runs = window_hashes(hashes, WINDOW)
    ranked = np.sort(runs)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(twice):
        return 0
    edge = np.zeros(len(hashes) + 1, np.int64)
    at = np.flatnonzero(np.isin(runs, twice))
    edge[at] += 1
    np.subtract.at(edge, at + WINDOW, 1)
    return int((np.cumsum(edge)[:-1] > 0).sum())


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, texts in column_slices(batch.column(2)):
            words = split_words(texts)
            hashes, body = words.hashes(), words.data[:words.doc_from[-1]]
            heads = np.concatenate([[0], np.cumsum((body & 0xC0) != 0x80)])
            length = np.concatenate([[0], np.cumsum(heads[words.end] - heads[words.start])])
            symbols = np.concatenate([[0], np.cumsum(_SYMBOL[body])])
            raw = body.tobytes()
            lines = [_dup_lines(raw[x:y]) for x, y in zip(words.doc_from[:-1], words.doc_from[1:])]
            repeats = [_repeat_words(hashes[x:y]) for x, y in zip(words.first[:-1], words.first[1:])]
            columns = [words.counts, np.diff(length[words.first]), np.diff(symbols[words.doc_from]), lines, repeats]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "grp", *(x.split()[0] for x in _STATS.split(", "))])


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``grp`` (language and source) and the counts of ``_STATS`` of every whole text."""
    group = F.xxhash64(F.col("lang").isNull(), "lang", F.col("source").isNull(), "source")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), group.alias("grp"), "text").mapInArrow(
        _statistics, f"doc_id long, grp long, {_STATS}")


def _transformed() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log(words), F.log((F.col("word_chars") + 1) / words), F.log1p(100 * F.col("n_symbols") / words),
            F.log1p("n_dup_lines"), F.col("n_repeat_words") / words]


def chi_square_cut(tail: float, degrees: int) -> float:
    """Value that a chi-square variable exceeds with probability ``tail``."""
    def above(x: float) -> float:
        # series of the lower incomplete gamma function
        a, term, total, k = degrees / 2, 1 / (degrees / 2), 0.0, 0
        while term > 1e-17 * (total + term):
            total += term
            k += 1
            term *= x / 2 / (a + k)
        return 1 - total * math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a))

    low, high = 1e-9, 400.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) > tail else (low, middle)
    return (low + high) / 2


def _estimates(core: float, spread: tuple[float, ...], prior: int):
    """Centre and whitening matrix of each group from its count, sums and sums of products."""
    p = len(spread)
    floor = np.diag(np.square(spread))
    # the core of a normal distribution has less variance than all of it
    shrink = core / (1 - _tail_of(chi_square_cut(1 - core, p), p + 2))

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            centres, matrices = [], []
            for n, sums, products in zip(frame["n"], frame["sums"], frame["products"]):
                mean = np.asarray(sums) / n
                scatter = np.zeros((p, p))
                scatter[np.triu_indices(p)] = np.asarray(products) / n
                scatter = scatter + np.triu(scatter, 1).T - np.outer(mean, mean)
                cov = (n * shrink * scatter + prior * floor) / (n + prior)
                cov += np.diag(np.maximum(np.diag(floor) - np.diag(cov), 0))
                centres.append(mean)
                matrices.append(np.linalg.inv(np.linalg.cholesky(cov))[np.tril_indices(p)])
            yield pd.DataFrame({"grp": frame["grp"], "centre": centres, "whiten": matrices})
    return run


def _tail_of(x: float, degrees: int) -> float:
    """Probability that a chi-square variable exceeds ``x``."""
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_cut(middle, degrees) > x else (low, middle)
    return (low + high) / 2


def _distance(p: int) -> Column:
    """Squared Mahalanobis distance of ``x0 ..`` under the joined ``centre`` and ``whiten``."""
    gaps = [F.col(f"x{i}") - F.col("centre")[i] for i in range(p)]
    rows = [sum(F.col("whiten")[i * (i + 1) // 2 + j] * gaps[j] for j in range(i + 1)) for i in range(p)]
    return sum(r * r for r in rows)


def robust_distances(points: DataFrame, spread: tuple[float, ...], core: float = CORE, steps: int = STEPS,
                     prior: int = PRIOR_DOCUMENTS) -> DataFrame:
    """Add ``distance`` to ``points(grp, fit, x0, x1, ...)``: squared, from the robust centre of the group.

    Only rows with ``fit`` take part in the estimates; a group without any gets
    distance null. ``spread`` holds the least spread of each statistic.
    """
    p = len(spread)
    xs = [f"x{i}" for i in range(p)]
    used = points.where("fit")
    middle = used.groupBy("grp").agg(*(F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(xs)))
    off = used.join(middle, "grp").groupBy("grp").agg(
        *(F.first(f"m{i}").alias(f"m{i}") for i in range(p)),
        *(F.percentile_approx(F.abs(F.col(x) - F.col(f"m{i}")), 0.5, 1000).alias(f"s{i}") for i, x in enumerate(xs)))
    scale = [1 / F.greatest(1.4826 * F.col(f"s{i}"), F.lit(float(s))) for i, s in enumerate(spread)]
    whiten = [scale[i] if i == j else F.lit(0.0) for i in range(p) for j in range(i + 1)]
    fitted = off.select("grp", F.array(*(F.col(f"m{i}") for i in range(p))).alias("centre"), F.array(*whiten).alias("whiten"))
    fitted = materialize(points.sparkSession, fitted, "outlier-groups")
    for _ in range(steps):
        near = used.join(fitted, "grp").select("grp", *xs, _distance(p).alias("distance"))
        cut = near.groupBy("grp").agg(F.percentile_approx("distance", core, 1000).alias("cut"))
        kept = near.join(cut, "grp").where("distance <= cut")
        sums = kept.groupBy("grp").agg(
            F.count("*").alias("n"), F.array(*(F.sum(x) for x in xs)).alias("sums"),
            F.array(*(F.sum(F.col(xs[i]) * F.col(xs[j])) for i in range(p) for j in range(i, p))).alias("products"))
        fitted = materialize(points.sparkSession, sums.mapInPandas(
            _estimates(core, tuple(spread), prior), "grp long, centre array<double>, whiten array<double>"), "outlier-groups")
    return points.join(fitted, "grp", "left").withColumn("distance", _distance(p)).drop("centre", "whiten")


def quality_rules(documents: DataFrame, tail: float = TAIL) -> DataFrame:
    """Judge ``documents(doc_id, text, lang, source, ...)`` by fixed rules and robust distance.

    Returns ``doc_id``, the counts, ``base_failed`` (fewer than 20 words, or over
    30 % of the words in repeated runs of 8), the squared ``distance`` from the
    robust centre of the document's language and source, and ``kept``.

    Documents that fail the fixed rules take no part in the estimates. A null
    language or source is a group of its own; null texts have no words and fail.
    Repeated rows count each. A small group leans on the least spread, so a
    single document is never an outlier. Other columns are ignored.
    """
    stats = text_statistics(documents)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    points = stats.withColumn("base_failed", failed).withColumn("fit", ~failed)
    points = points.withColumns({f"x{i}": x for i, x in enumerate(_transformed())})
    points = materialize(documents.sparkSession, points, "text-statistics")
    judged = robust_distances(points, LEAST_SPREAD)
    within = F.col("distance") <= chi_square_cut(tail, len(LEAST_SPREAD))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "distance", (~F.col("base_failed") & within).alias("kept"))


def document_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every row of ``documents``."""
    return quality_rules(spark.read.parquet(f"{table_dir}/documents.parquet"))
