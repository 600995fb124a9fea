"""Round trips through the file formats the library reads and writes."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile

from tidemark.sources import tables

D = dt.date


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), "out")


def _bars(spark):
    # awkward doubles (shortest-repr edge cases, huge, tiny, negative zero) and
    # nulls, so that a lossy text form would show up
    rows = [
        ("AAA", D(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 100.0),
        ("AAA", D(2024, 1, 3), 0.1 + 0.2, 1e300, 5e-324, 1 / 3, 0.0),
        ("BRK-B", D(2024, 1, 2), None, 3.25, 3.0, 3.125, None),
        ("BRK-B", D(2023, 12, 29), -0.0, 12345678.901234567, 2.5, 7.0, 1e-7),
        ("ZZ", D(2024, 2, 29), 10.0, 11.0, 9.0, 10.5, 123456789012.0),
    ]
    schema = "ticker string, date date, open double, high double, low double, close double, volume double"
    return spark.createDataFrame(rows, schema)


def _as_set(df):
    return sorted(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


def test_feature_csv_round_trip_keeps_types_and_nulls(spark, sf0001):
    wine = tables.read_table(spark, sf0001, "wine_samples")
    path = _fresh("wine")
    tables.write_feature_csv(wine, path)
    back = tables.read_feature_csv(spark, path, "wine_samples")
    assert back.schema == wine.schema
    assert _as_set(back) == _as_set(wine)
    with open(os.path.join(path, next(f for f in os.listdir(path) if f.endswith(".csv")))) as fh:
        assert ";" in fh.readline()


def test_feature_csv_matches_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="toy-")
    with open(os.path.join(folder, "t.csv"), "w") as fh:
        fh.write("label;feature_4;feature_3;feature_2;feature_1;feature_0\n")
        fh.write("1;0.5;0.25;;-1;2\n")
    got = tables.read_feature_csv(spark, folder, "toy_samples")
    assert got.columns == ["feature_0", "feature_1", "feature_2", "feature_3", "feature_4", "label"]
    assert tuple(got.first()) == (2.0, -1.0, None, 0.25, 0.5, 1)


def test_feature_csv_without_a_feature_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="toy-short-")
    with open(os.path.join(folder, "t.csv"), "w") as fh:
        fh.write("feature_0;label\n1;0\n")
    try:
        tables.read_feature_csv(spark, folder, "toy_samples")
    except ValueError as err:
        assert "feature_1" in str(err)
    else:
        raise AssertionError("a missing feature column must fail")
