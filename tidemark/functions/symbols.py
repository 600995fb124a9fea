"""Ticker symbol normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_symbol(c: Column) -> Column:
    """Trim white space, upper-case and write class suffixes with '-' (BRK.B -> BRK-B).

    An empty result becomes null so that it can never match a real symbol.
    """
    s = F.translate(F.upper(F.btrim(c, F.lit(" \t\n\x0b\f\r"))), ".", "-")
    return F.when(s == F.lit(""), F.lit(None).cast("string")).otherwise(s)
