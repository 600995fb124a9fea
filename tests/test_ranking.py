"""Exact ranks within groups, with one group holding a third of the rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.operators.ranking import exact_rank


def test_exact_rank_matches_brute_force_at_any_width(spark):
    rng = random.Random(3)
    rows = [("hot", rng.randint(0, 50), i) for i in range(600)]
    rows += [(f"g{rng.randint(0, 40)}", rng.randint(0, 50), 600 + i) for i in range(1200)]
    rows += [(None, 1, 5000), (None, 0, 5001)]  # a null group ranks on its own
    df = spark.createDataFrame(rows, "g string, score int, id long")
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for pos, r in enumerate(members, start=1):
            want[r[2]] = pos
    for width in (1, 7, 32):
        ranked = exact_rank(df.repartition(5), ["g"], [F.col("score").desc(), "id"], partitions=width)
        got = {r.id: r.pos for r in ranked.select("id", "pos").collect()}
        assert got == want, width
