"""Declared schemas of the delivered tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so schemas are never
inferred and a delivery with a drifted column type fails at the scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KV = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
]))

SCHEMAS: dict[str, T.StructType] = {
    "bars": T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("feed", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "portfolios": T.StructType([
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("portfolio_name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]),
    "price_requests": T.StructType([
        T.StructField("document_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "backtest_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("short_window", T.LongType()),
        T.StructField("long_window", T.LongType()),
        T.StructField("lookback", T.LongType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("order_size", T.DoubleType()),
        T.StructField("position_cap", T.DoubleType()),
        T.StructField("initial_cash", T.DoubleType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]),
    "wine_samples": T.StructType(
        [T.StructField("sample_id", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in (
            "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar",
            "chlorides", "free_sulfur_dioxide", "total_sulfur_dioxide", "density",
            "ph", "sulphates", "alcohol")]
        + [T.StructField("color", T.StringType()), T.StructField("quality", T.LongType())]
    ),
    "toy_samples": T.StructType(
        [T.StructField("row_id", T.LongType())]
        + [T.StructField(f"feature_{i}", T.DoubleType()) for i in range(5)]
        + [T.StructField("label", T.LongType())]
    ),
    "images": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
    ]),
    "label_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]),
    "detections": T.StructType([
        T.StructField("det_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("x_center", T.DoubleType()),
        T.StructField("y_center", T.DoubleType()),
        T.StructField("box_w", T.DoubleType()),
        T.StructField("box_h", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
    ]),
    "runs": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment_id", T.LongType()),
        T.StructField("experiment_name", T.StringType()),
        T.StructField("parent_run_id", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("params", _KV),
        T.StructField("tags", _KV),
        T.StructField("artifact_paths", T.ArrayType(T.StringType())),
    ]),
    "metric_log": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("step", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "model_versions": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
}

WINE_FEATURES = [f.name for f in SCHEMAS["wine_samples"].fields[1:12]]
TOY_FEATURES = [f"feature_{i}" for i in range(5)]


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one delivered table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


#: Quotes are doubled, white space counts, and a line break inside quotes doesn't end the row.
_FEATURE_CSV = {"header": True, "sep": ";", "quote": '"', "escape": '"', "lineSep": "\n", "multiLine": True,
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_feature_csv(spark: SparkSession, path: str, name: str = "wine_samples") -> DataFrame:
    """Read a ';'-separated feature table with a header, typed by its declared schema.

    Columns are matched by name, so a file with its columns in another order
    (or without the id column) still reads correctly; a missing feature column
    is an error rather than a silent null. A field without any character is null,
    and a quoted empty one is an empty text.
    """
    schema = SCHEMAS[name]
    # the reader turns the text given as nullValue into null, so it must be one that no field holds
    raw = spark.read.options(**_FEATURE_CSV, nullValue=uuid.uuid4().hex).csv(path)
    missing = [f.name for f in schema.fields[1:] if f.name not in raw.columns]
    if missing:
        raise ValueError(f"feature CSV at {path} lacks columns {missing}")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in raw.columns]
    return raw.select(*cols)


def write_feature_csv(df: DataFrame, path: str) -> None:
    """Write a feature table as ';'-separated CSV with a header, one file per partition."""
    df.write.options(**_FEATURE_CSV, nullValue="", emptyValue='""').csv(path)
