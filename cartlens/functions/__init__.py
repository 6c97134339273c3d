"""Column-level building blocks: parsing, normalisation, calendar parts and rates."""

from cartlens.functions.calendar import day_of_week, is_weekend, month_label, utc_date, utc_hour
from cartlens.functions.parsing import (
    category_levels,
    normalize_event_type,
    normalize_label,
    normalize_token,
    parse_event_time,
    parse_id,
    parse_price,
    price_band,
    session_key,
)
from cartlens.functions.rates import rounded_rate, safe_ratio

__all__ = [
    "category_levels",
    "day_of_week",
    "is_weekend",
    "month_label",
    "normalize_event_type",
    "normalize_label",
    "normalize_token",
    "parse_event_time",
    "parse_id",
    "parse_price",
    "price_band",
    "rounded_rate",
    "safe_ratio",
    "session_key",
    "utc_date",
    "utc_hour",
]
