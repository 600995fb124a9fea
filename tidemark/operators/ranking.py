"""Exact positions in a total order within groups, without a single-task window.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends a whole group
to one task, which breaks when one group holds a large share of the rows.
Here rows are range-partitioned on (group, order), so a big group spans many
partitions; each partition numbers its own rows, and a small table of
per-partition counts supplies the offset of every partition within its group.
The range-partitioned frame is checkpointed first so that the counts and the
local numbers see the same partition boundaries even if tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def exact_rank(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
               name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group.

    ``order_cols`` must order rows totally within a group (add a unique
    tie-breaker); the result does not depend on partitioning or row order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = (df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    local_w = Window.partitionBy("_pid", *group_cols).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    counts = ranged.groupBy("_pid", *group_cols).agg(F.count("*").alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    # null-safe on the group keys: a null group is a group too, and its rows stay
    l, o = local.alias("_l"), offsets.alias("_o")
    cond = [F.col("_l._pid") == F.col("_o._pid")] + [F.col(f"_l.{g}").eqNullSafe(F.col(f"_o.{g}")) for g in group_cols]
    return (l.join(o, cond)
            .select("_l.*", F.col("_o._offset").alias("_offset"))
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_offset"))
