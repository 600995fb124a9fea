"""Size-checked joins give the plain join's rows on both sides of the bound."""

from __future__ import annotations

from tidemark.operators import joins


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _frames(spark):
    # repeated keys on both sides, a null key, and a key present on one side only
    big = spark.createDataFrame(
        [("A", 1), ("A", 2), ("B", 3), (None, 4), ("C", 5), ("A", 2)], "k string, v int")
    small = spark.createDataFrame(
        [("A", 10), ("A", 11), ("B", 12), (None, 13), ("D", 14)], "k string, w int")
    return big, small


def test_fan_out_matches_plain_join_within_and_beyond_the_bound(spark):
    big, small = _frames(spark)
    want = _rows(big.join(small, "k"))
    assert len(want) == 7
    assert _rows(joins.fan_out(big, small, "k")) == want
    assert _rows(joins.fan_out(big, small, "k", max_broadcast_rows=0)) == want
    left = _rows(big.join(small, "k", "left"))
    assert _rows(joins.fan_out(big, small, "k", "left", max_broadcast_rows=0)) == left


def test_keep_keys_matches_semi_join_within_and_beyond_the_bound(spark):
    big, small = _frames(spark)
    want = _rows(big.join(small, "k", "left_semi"))
    assert want == sorted([("A", 1), ("A", 2), ("A", 2), ("B", 3)], key=repr)
    assert _rows(joins.keep_keys(big, small, "k")) == want
    assert _rows(joins.keep_keys(big, small, "k", max_broadcast_rows=0)) == want
