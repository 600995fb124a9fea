"""Filters that return whole rows of a document table for the verdicts of the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import contaminated
from tidemark.llm.near_dedup import near_duplicates
from tidemark.llm.robust_outliers import quality_rules
from tidemark.session import materialize


def _keyed(documents: DataFrame) -> tuple[DataFrame, str]:
    """Rows with a key of their own, and its name: operators judge by id, but ids may repeat or be missing.

    The rows are written, so that each has the same key in every pass.
    """
    key, taken = "row_key", {c.lower() for c in documents.columns}
    while key in taken:
        key += "_"
    return materialize(documents.sparkSession, documents.withColumn(key, F.monotonically_increasing_id()), "keyed-rows"), key


def _without(rows: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    """Rows whose key isn't in ``rejected(doc_id)``."""
    gone = materialize(rows.sparkSession, rejected.select(F.col("doc_id").alias(key)).distinct(), "rejected")
    return rows.join(gone, key, "left_anti").drop(key)


def keep_regular(documents: DataFrame) -> DataFrame:
    """Drop the rows that the quality rules reject."""
    rows, key = _keyed(documents)
    return _without(rows, key, quality_rules(rows.withColumn("doc_id", F.col(key))).where("not kept"))


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of near copies, that of the least ``doc_id``."""
    rows, key = _keyed(documents)
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"), width=width, percent=percent)
    groups = materialize(rows.sparkSession, groups.select(F.col("doc_id").alias(key), "component_id"), "near-verdicts")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    first = groups.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(F.min_by(key, order).alias(key))
    return rows.join(first.select(key), key, "left_semi").drop(key)


def keep_untested(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that hold half or more of a benchmark item."""
    rows, key = _keyed(documents)
    return _without(rows, key, contaminated(rows.select(F.col(key).alias("doc_id"), "text"), benchmark))
