"""Turn a raw document table into token ids ready for training.

Each stage takes what the one before kept, written as Parquet and read again, so
a lost executor costs no more than the stage that runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.filters import keep_one_of_each, keep_regular, keep_untested
from tidemark.llm.nbest_pieces import encode_pieces
from tidemark.llm.ordinal_quality import fit_labelled, keep_graded
from tidemark.session import materialize


def quality(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep documents that are more likely of the best grade than not, by a model fitted on the ``labels`` table."""
    return keep_graded(docs, fit_labelled(spark, docs, table_dir))


def rules(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop short and repetitive documents and outliers of their language and source."""
    return keep_regular(docs)


def near_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its 5-word shingles."""
    return keep_one_of_each(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that hold items of the ``benchmark`` table."""
    return keep_untested(docs, spark.read.parquet(f"{table_dir}/benchmark.parquet"))


def pieces(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Encode the documents with the SentencePiece vocabulary in ``TOKENIZER_DIR``."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", quality),
    ("quality rules", rules),
    ("near duplicates", near_copies),
    ("benchmark decontamination", benchmarks),
    ("piece encoding", pieces),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
