"""Numeric column expressions with the exact semantics the results depend on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c: Column) -> Column:
    """Round to 2 decimals, halves to even, the way ``numpy.round`` does.

    ``rint(x * 100) / 100`` rounds the scaled binary value, which is what makes
    2.675 become 2.67; adding 0.0 turns a negative zero into zero.
    """
    return F.rint(c * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def floor_div(a: Column, b: Column) -> Column:
    """IEEE floor division of positive doubles, as Python's ``a // b``.

    Python computes ``(a - fmod(a, b)) / b`` and rounds that to the nearest
    integer, so ``5000 // 0.1`` is 49999 where ``floor(5000 / 0.1)`` is 50000.
    """
    q = (a - a % b) / b
    fl = F.floor(q).cast("double")
    return F.when(q - fl > F.lit(0.5), fl + F.lit(1.0)).otherwise(fl)


def safe_div(a: Column, b: Column) -> Column:
    """``a / b`` that is null where ``b`` is zero or null (ANSI mode raises)."""
    return F.when(b.isNull() | (b == F.lit(0)), F.lit(None).cast("double")).otherwise(a / b)


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
