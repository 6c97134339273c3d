"""Ratios as the reports publish them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_rate(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half-up; NULL when the denominator is 0.

    Long over long divides as a double; Spark rounds a double through its
    shortest decimal text, which equals half-up rounding of the exact ratio for
    any count below about 10**11.  Rates are never clamped.
    """
    return F.round(F.try_divide(numerator.cast("double"), F.nullif(denominator, F.lit(0))), places)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded double ratio that is 0 when the denominator is 0."""
    return F.when(denominator == 0, F.lit(0.0)).otherwise(numerator.cast("double") / denominator)
