"""Helpers for safe division and for comparisons that tolerate floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

COMPARISON_DECIMALS = 6


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def percent(part: Column, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is 0."""
    return ratio(part * 100.0, total)


def zero_fill(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def round_for_comparison(
    value: Column | str, decimals: int = COMPARISON_DECIMALS
) -> Column:
    """Round a value before comparing or ranking so floating-point summation order does not affect the result."""
    return F.round(value, decimals)
