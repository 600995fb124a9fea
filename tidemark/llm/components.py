"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at the least id among them and the node.

    ``larger_only`` moves the neighbours above the node (links come in both
    directions); otherwise those below it move, and the node itself.
    """
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
    joined = links.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b"))
    else:
        own = least.select("a", F.col("to").alias("b"))
        moved = joined.select(F.col("b").alias("a"), F.col("to").alias("b")).union(own)
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``id, component`` for every node of ``links(a, b)``.

    ``component`` is the least id that can be reached. Links may repeat, point
    either way or from a node to itself; null ends are ignored. Large and small
    stars alternate until nothing moves, which takes a number of passes
    logarithmic in the longest chain. Every pass is written to the shared
    folder, so a lost executor repeats one pass at most.
    """
    spark = links.sparkSession
    ids = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    now = materialize(spark, ids.where("a != b").distinct(), "components")
    before = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = _towards_least(both, larger_only=True)
        now = materialize(spark, _towards_least(up, larger_only=False), "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = now.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
