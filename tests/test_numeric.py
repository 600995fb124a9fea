"""The numeric expressions agree with numpy rounding and Python floor division."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.numeric import floor_div, round2

positive = st.floats(min_value=1e-3, max_value=1e7, allow_nan=False, allow_infinity=False)
anything = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)


@settings(max_examples=15, deadline=None)
@given(st.lists(anything, min_size=1, max_size=60))
def test_round2_matches_numpy(spark, values):
    # halves and values whose scaled binary form sits just off a half
    values = values + [2.675, 0.125, -0.125, 1.005, -0.0, 0.005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    want = [float(np.round(v, 2)) + 0.0 for v in values]
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(positive, positive), min_size=1, max_size=60))
def test_floor_div_matches_python(spark, pairs):
    pairs = pairs + [(5000.0, 0.1), (1.0, 0.1), (10000.0, 33.25), (0.3, 0.1)]
    df = spark.createDataFrame(pairs, "a double, b double")
    got = [r[0] for r in df.select(floor_div(F.col("a"), F.col("b"))).collect()]
    assert got == [a // b for a, b in pairs]
