"""Per-value profiles of raw fields: how each distinct raw text is typed.

Each profile first takes the distinct raw texts (a partial-aggregated
``distinct``), then applies the same column functions the cleaning job uses, so
the tables document the cleaning rules on the data actually received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import (
    category_levels,
    day_of_week,
    is_weekend,
    month_label,
    normalize_event_type,
    normalize_label,
    normalize_token,
    parse_event_time,
    parse_id,
    parse_price,
    price_band,
    session_key,
    utc_date,
    utc_hour,
)


def _stack_distinct(raw: DataFrame, fields: tuple[str, ...], name_col: str) -> DataFrame:
    """Distinct (field name, raw text) pairs of several text columns."""
    stacked = raw.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias(name_col), F.col(f).alias("raw")) for f in fields])).alias("s")
    ).select("s.*")
    return stacked.distinct()


def event_time_values(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL event time text and its parsed instant."""
    texts = raw.select("event_time").filter(F.col("event_time").isNotNull()).distinct()
    return texts.select("event_time", parse_event_time("event_time").alias("event_ts"))


def id_values(raw: DataFrame) -> DataFrame:
    """Each id column's distinct non-NULL raw texts and their 64-bit values."""
    pairs = _stack_distinct(raw, ("product_id", "category_id", "user_id"), "id_column")
    return pairs.filter(F.col("raw").isNotNull()).select("id_column", "raw", parse_id("raw").alias("value"))


def price_values(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL price text, its parsed amount and whether it passes the price rule."""
    texts = raw.select(F.col("price").alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    price = parse_price("raw")
    return texts.select("raw", price.alias("price"), F.coalesce(price > 0, F.lit(False)).alias("valid"))


def price_band_values(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL price text with its parsed amount and band."""
    texts = raw.select(F.col("price").alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    return texts.select("raw", parse_price("raw").alias("price"), price_band(parse_price("raw")).alias("price_band"))


def text_field_values(raw: DataFrame) -> DataFrame:
    """Each text field's distinct raw values (NULL included) and their normal form."""
    pairs = _stack_distinct(raw, ("event_type", "category_code", "brand", "user_session"), "field")
    field, value = F.col("field"), F.col("raw")
    normalized = (
        F.when(field == "event_type", normalize_event_type(value))
        .when(field == "user_session", normalize_token(value))
        .otherwise(normalize_label(value))
    )
    return pairs.select("field", "raw", normalized.alias("normalized"))


def session_key_values(raw: DataFrame) -> DataFrame:
    """Each distinct pair of raw user id and token texts (NULL included) with its session key."""
    pairs = raw.select("user_id", "user_session").distinct()
    return pairs.select("user_id", "user_session", session_key("user_id", "user_session").alias("session_id"))


def category_level_values(raw: DataFrame) -> DataFrame:
    """Each distinct raw category code (NULL included), normalised and split into two levels."""
    codes = raw.select(F.col("category_code").alias("raw")).distinct()
    code = normalize_label("raw")
    level_1, level_2 = category_levels(code)
    return codes.select(
        "raw", code.alias("category_code"), level_1.alias("category_level_1"), level_2.alias("category_level_2")
    )


def event_calendar_values(raw: DataFrame) -> DataFrame:
    """Each distinct parsed event instant with its UTC calendar parts."""
    instants = (
        raw.select(parse_event_time("event_time").alias("event_ts")).filter(F.col("event_ts").isNotNull()).distinct()
    )
    day = utc_date(F.col("event_ts"))
    return instants.select(
        "event_ts",
        day.alias("event_date"),
        F.year(day).alias("event_year"),
        F.month(day).alias("event_month"),
        utc_hour(F.col("event_ts")).alias("event_hour"),
        day_of_week(day).alias("day_of_week"),
        is_weekend(day).alias("is_weekend"),
        month_label(day).alias("month_label"),
    )
