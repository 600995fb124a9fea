"""Tabular learning on Spark: exact seeded splits, training moments, scaling and metrics.

Splits are exact in size and stable under any partitioning: rows are ordered
by the MD5 of ``'<seed>:<id>'`` and cut at fixed counts.  The global rank is
built without a single-partition window: rows fall into 4,096 buckets by the
first three hex digits of the hash (MD5 spreads them evenly), the bucket
sizes are counted (a 4,096-row table, broadcast by construction), and a rank
inside each bucket plus the bucket's offset gives the global rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

HASH_BUCKET_DIGITS = 3  # 16**3 = 4,096 buckets


def split_hash(id_col: str, seed: int = 42) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def hash_rank(df: DataFrame, id_col: str, seed: int = 42) -> DataFrame:
    """Add ``_rank`` (1-based, global order of (md5, id)) and ``_n`` (row count)."""
    h = split_hash(id_col, seed)
    keyed = (df.withColumn("_h", h)
             .withColumn("_bucket", F.conv(F.substring("_h", 1, HASH_BUCKET_DIGITS), 16, 10).cast("int")))
    sizes = keyed.groupBy("_bucket").agg(F.count("*").alias("_size"))
    # 4,096 rows at most: a single ordered window over this small table is cheap
    whole = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_size").over(whole).alias("_n"))
    local = Window.partitionBy("_bucket").orderBy("_h", id_col)
    return (keyed.join(F.broadcast(offsets), "_bucket")
            .withColumn("_rank", F.col("_offset") + F.row_number().over(local))
            .drop("_h", "_bucket", "_offset"))


def exact_split(df: DataFrame, id_col: str, fractions: list[tuple[str, float]], rest: str,
                seed: int = 42) -> DataFrame:
    """Label each row with a split name by hash order and exact sizes.

    ``fractions`` is applied in turn to what is left: with ``[('test', 0.25),
    ('val', 0.2)]`` the first ``ceil(0.25 n)`` rows are test and the next
    ``ceil(0.2 (n - test))`` are val, the way successive seeded hold-outs
    size their parts.  Every other row gets ``rest``.
    """
    ranked = hash_rank(df, id_col, seed)
    left = F.col("_n")
    bound = F.lit(0).cast("bigint")
    label = None
    for name, frac in fractions:
        size = F.ceil(F.lit(frac) * left).cast("bigint")
        bound = bound + size
        cond = F.col("_rank") <= bound
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        left = left - size
    label = label.otherwise(F.lit(rest)) if label is not None else F.lit(rest)
    return ranked.withColumn("split", label).drop("_rank", "_n")


def drop_incomplete(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows whose features are all present (null and NaN count as missing)."""
    ok = F.lit(True)
    for c in features:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.filter(ok)


def training_moments(split: DataFrame, features: list[str], train_name: str = "train") -> DataFrame:
    """One row: mean and population deviation of each feature over training rows.

    Columns ``<feature>__mean`` and ``<feature>__std``; a single partial
    aggregation, so no validation or test row is read into the moments.
    """
    train = split.filter(F.col("split") == train_name)
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    return train.agg(*aggs)


def moments_long(moments: DataFrame, features: list[str]) -> DataFrame:
    """Wide moments row as (feature, mean, std) rows, in feature order."""
    entries = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"),
                                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"))
                        for i, c in enumerate(features)])
    return moments.select(F.inline(entries))


def standardize(rows: DataFrame, moments: DataFrame, features: list[str]) -> DataFrame:
    """Add ``features``: array of (x - mean) / std in column order, 0 where std is 0.

    The one-row moments table is broadcast; its size is fixed by the feature count.
    """
    scaled = []
    for c in features:
        mean, std = F.col(f"{c}__mean"), F.col(f"{c}__std")
        scaled.append(F.when(std > 0, (F.col(c) - mean) / std).otherwise(F.lit(0.0)))
    moment_cols = [f"{c}__{m}" for c in features for m in ("mean", "std")]
    return (rows.crossJoin(F.broadcast(moments))
            .withColumn("features", F.array(*scaled))
            .drop(*moment_cols))


def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                   by: list[str] | None = None) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1 (0 when undefined), in one pass."""
    y, p = F.col(label), F.col(prediction)
    tp = F.count_if((y == 1) & (p == 1))
    fp = F.count_if((y != 1) & (p == 1))
    fn = F.count_if((y == 1) & (p != 1))
    agg = (scored.groupBy(*(by or [])) if by else scored.groupBy()).agg(
        F.count("*").alias("_n"), F.count_if(y == p).alias("_hit"),
        tp.alias("_tp"), fp.alias("_fp"), fn.alias("_fn"))

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    precision = ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    return (agg.withColumn("accuracy", ratio(F.col("_hit"), F.col("_n")))
            .withColumn("precision", precision)
            .withColumn("recall", recall)
            .withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"),
                                    F.col("precision") + F.col("recall")))
            .drop("_n", "_hit", "_tp", "_fp", "_fn"))


def confusion_counts(scored: DataFrame, by: list[str], classes: list[int],
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (actual, predicted) over the full class grid, zero cells included.

    The grid is made per group with a generator, so no cross join is needed.
    """
    counts = (scored.groupBy(*by, F.col(label).cast("int").alias("actual"),
                             F.col(prediction).cast("int").alias("predicted"))
              .agg(F.count("*").alias("row_count")))
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                      for a in classes for p in classes])
    grid = scored.select(*by).distinct().select(*by, F.inline(cells))
    return (grid.join(counts, [*by, "actual", "predicted"], "left")
            .select(*by, "actual", "predicted", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def regression_metrics(scored: DataFrame, target: str, prediction: str, by: list[str]) -> DataFrame:
    """Rows scored, MSE, RMSE and the population deviation of the target, per group."""
    err = F.col(prediction) - F.col(target)
    return (scored.filter(F.col(prediction).isNotNull())
            .groupBy(*by)
            .agg(F.count("*").alias("rows"), F.avg(err * err).alias("mse"),
                 F.stddev_pop(target).alias("baseline_rmse"))
            .withColumn("rmse", F.sqrt("mse"))
            .select(*by, "rows", "mse", "rmse", "baseline_rmse"))
