"""Joins whose strategy depends on a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# key sets up to this many rows are broadcast (a million short keys is tens of MB)
BROADCAST_KEY_ROWS = 1_000_000


def shuffle_width(df: DataFrame) -> int:
    """The session's shuffle partition count, for shuffles whose output grows after them."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def keep_keys(big: DataFrame, keys: DataFrame, on: list[str] | str,
              max_broadcast_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """Rows of ``big`` whose key appears in ``keys`` (a left semi-join).

    The distinct key set is counted first.  Within the bound it is broadcast,
    so ``big`` keeps its partitioning and no shuffle of ``big`` is added;
    beyond it the semi-join shuffles both sides on the key.
    """
    on = [on] if isinstance(on, str) else list(on)
    distinct_keys = keys.select(*on).distinct()
    if distinct_keys.count() <= max_broadcast_rows:
        return big.join(F.broadcast(distinct_keys), on, "left_semi")
    return big.join(distinct_keys, on, "left_semi")


def fan_out(big: DataFrame, small: DataFrame, on: list[str] | str, how: str = "inner",
            max_broadcast_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """Join a small table whose rows multiply the rows of ``big`` (spec x grid).

    The output is many times larger than either input, so it has to be made
    inside the partitions of ``big``: a plan that broadcasts ``big`` and
    streams the small side would build every output row in the few tasks of
    the small side.  The small side is counted and broadcast within the bound;
    beyond it, it is the build side of a shuffled hash join.
    """
    if small.count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small.hint("shuffle_hash"), on, how)
