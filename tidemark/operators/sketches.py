"""Approximate statistics with Spark's mergeable sketches.

``percentile_approx`` keeps a Greenwald-Khanna summary per group and
``approx_count_distinct`` a HyperLogLog++ register set; both are partial
aggregates, so every group is summarized map-side before the shuffle and a
hot group never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# rank error of percentile_approx is at most n / accuracy: 0.01% of the group
PERCENTILE_ACCURACY = 10_000
# relative standard deviation of the distinct count: 2^15 registers, so a 2%
# error is 3.5 deviations; small counts fall in the near-exact linear-counting range
DISTINCT_RSD = 0.008


def close_returns(clean: DataFrame) -> DataFrame:
    """close / previous close - 1 over each ticker's consecutive clean bars."""
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("close").over(w)
    return (clean.select("ticker", "date", "close")
            .withColumn("ret", F.col("close") / prev - F.lit(1.0))
            .filter(F.col("ret").isNotNull()))


def return_quantiles(clean: DataFrame) -> DataFrame:
    q = F.percentile_approx("ret", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
    return (close_returns(clean).groupBy("ticker")
            .agg(F.count("*").alias("returns"), q.alias("_q"))
            .select("ticker", "returns", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


def active_tickers_per_month(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.approx_count_distinct("ticker", DISTINCT_RSD).alias("tickers")))


def box_area_quantiles(boxes: DataFrame) -> DataFrame:
    q = F.percentile_approx(F.col("box_w") * F.col("box_h"), [0.5, 0.9], PERCENTILE_ACCURACY)
    return (boxes.groupBy("dataset")
            .agg(F.count("*").alias("boxes"), q.alias("_q"))
            .select("dataset", "boxes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
