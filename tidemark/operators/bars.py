"""Clean daily bars: validate, normalize symbols and resolve repeats and corrections.

One shuffle classifies every raw row.  Valid rows are ranked within their
(ticker, date) key by the correction order (latest ``loaded_at`` first, then
the greatest prices); rank 1 is the clean bar and everything else is a
reject with a reason.  Invalid rows are spread over partitions by a hash of
their content, so rows with a missing ticker or date never pile up in one
null-key partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.functions.symbols import normalize_symbol

PRICE_FIELDS = ["open", "high", "low", "close", "volume"]
CLEAN_COLUMNS = ["ticker", "date", *PRICE_FIELDS, "feed", "loaded_at"]
REJECT_COLUMNS = ["raw_ticker", "ticker", "date", "loaded_at", "reason"]

# order in which a valid row beats another valid row of the same (ticker, date)
WINNER_ORDER = ["loaded_at", "close", "open", "high", "low", "volume", "feed", "raw_ticker"]


def _fields_ok() -> Column:
    ok = F.lit(True)
    for c in PRICE_FIELDS:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return ok


def reject_reason() -> Column:
    """First failing validity rule of a raw row, null when the row is valid."""
    return (F.when(F.col("ticker").isNull(), "missing_ticker")
            .when(F.col("date").isNull(), "missing_date")
            .when(~_fields_ok(), "missing_field")
            .when(~(F.col("close") > 0), "non_positive_close"))


def classify_bars(raw: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Tag each raw bar with ``reason`` (null for the winning row of its key).

    Output columns: raw_ticker, ticker (normalized), date, prices, feed,
    loaded_at, reason.  Exactly one row per (ticker, date) with a valid row has
    a null reason; losing valid rows, exact repeats included, are 'superseded'.
    Rows that differ in the columns ``within`` never compete.
    """
    df = (raw.withColumnRenamed("ticker", "raw_ticker")
          .withColumn("ticker", normalize_symbol(F.col("raw_ticker")))
          .withColumn("invalid", reject_reason()))
    spread = F.when(F.col("invalid").isNotNull(), F.xxhash64(*[F.col(c) for c in raw.columns]))
    w = (Window.partitionBy(
            *within,
            F.when(F.col("invalid").isNull(), F.col("ticker")),
            F.when(F.col("invalid").isNull(), F.col("date")),
            spread)
         .orderBy(*[F.col(c).desc() for c in WINNER_ORDER]))
    ranked = df.withColumn("_rn", F.row_number().over(w))
    reason = F.coalesce(
        F.col("invalid"),
        F.when(F.col("_rn") > 1, F.lit("superseded")),
    )
    return ranked.withColumn("reason", reason).drop("invalid", "_rn")


def clean_from_classified(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def rejects_from_classified(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def clean_bars(raw: DataFrame) -> DataFrame:
    """Clean bars straight from raw rows (no quarantine output)."""
    return clean_from_classified(classify_bars(raw))


def winners_by_key(candidates: DataFrame) -> DataFrame:
    """Merge already-valid candidate rows into one row per (ticker, date).

    This is the merge rule of the clean table: it is associative, commutative
    and idempotent, so batches can be merged in any split, in any order and
    more than once with the same result.
    """
    ordered = F.struct(*[F.col(c) for c in WINNER_ORDER[:-1]])
    best = (candidates
            .groupBy("ticker", "date")
            .agg(F.max(F.struct(ordered.alias("k"), F.struct(*[F.col(c) for c in PRICE_FIELDS + ["feed", "loaded_at"]]).alias("v"))).alias("m")))
    return best.select("ticker", "date", *[F.col(f"m.v.{c}").alias(c) for c in PRICE_FIELDS + ["feed", "loaded_at"]])


def valid_candidates(raw: DataFrame) -> DataFrame:
    """Valid raw rows with normalized symbols, ready for :func:`winners_by_key`."""
    return (raw.withColumnRenamed("ticker", "raw_ticker")
            .withColumn("ticker", normalize_symbol(F.col("raw_ticker")))
            .filter(reject_reason().isNull())
            .select(*CLEAN_COLUMNS))


def upsert_bars(table: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Merge a raw delivery into a clean table by (ticker, date).

    Keys not present are inserted; for present keys the valid row that wins
    the correction order replaces the stored one; nothing is deleted.
    """
    return winners_by_key(table.select(*CLEAN_COLUMNS).unionByName(valid_candidates(batch_raw)))


def lookback_window(clean: DataFrame, end_date: str = "2025-01-01", days: int = 1825) -> DataFrame:
    """Bars with end - days <= date < end (the downloader's five-year window)."""
    end = F.to_date(F.lit(end_date))
    return (clean.filter((F.col("date") >= F.date_sub(end, days)) & (F.col("date") < end))
            .select("ticker", "date", *PRICE_FIELDS))
