"""Calendar parts of an instant, always in UTC.

Spark's ``hour`` and ``to_date`` follow the session time zone.  These helpers
derive the parts from epoch seconds instead, so results are UTC whatever the
session is set to, and they stay plain arithmetic inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_seconds(ts) / _DAY).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(_DAY)) / 3600).cast("int")


def day_of_week(date: Column) -> Column:
    """1 for Sunday up to 7 for Saturday."""
    return F.dayofweek(date)


def is_weekend(date: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(date).isin(1, 7)


def month_label(date: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.format_string("%04d-%02d", F.year(date), F.month(date))
