"""Names, schemas and fixed values shared by every stage of the shop pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine text fields of a landing CSV file, in file order.
RAW_FIELDS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

# Header line a landing file must carry to be loaded.
EXPECTED_HEADER = ",".join(RAW_FIELDS)

RAW_CSV_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

# Event types a clean event may have.
EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")

# Price band labels, in price order; the labels sort in the same order.
PRICE_BANDS = ("01_bajo_<10", "02_medio_10_49.99", "03_alto_50_99.99", "04_premium_>=100")
# Lower edges of the second, third and fourth band.
PRICE_BAND_EDGES = (10, 50, 100)

# Layout of the event time text: date, time and a required zone.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss z"

# Money type of a cleaned price.
PRICE_TYPE = "decimal(18,2)"

# Quality rules in reporting order.
RULE_NAMES = (
    "valid_time",
    "valid_event_type",
    "valid_product",
    "valid_user",
    "session_present",
    "valid_price",
)

# Columns of the clean events table, in order.
CLEAN_COLUMNS = (
    "event_ts",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "category_level_1",
    "category_level_2",
    "brand",
    "price",
    "price_band",
    "user_id",
    "user_session",
    "session_id",
    "event_date",
    "event_year",
    "event_month",
    "event_hour",
    "source_file",
    "source_file_path",
    "processing_timestamp",
)

# Columns of the sessions table, in order.
SESSION_COLUMNS = (
    "session_id",
    "user_id",
    "session_start",
    "session_end",
    "duration_seconds",
    "event_count",
    "view_count",
    "cart_count",
    "remove_count",
    "purchase_count",
    "distinct_products",
    "distinct_categories",
    "distinct_brands",
    "avg_event_price",
    "max_event_price",
    "cart_value_events",
    "purchase_value",
    "has_view",
    "has_cart",
    "has_purchase",
    "is_abandoned_cart",
    "first_category",
    "first_price_range",
    "start_hour",
    "is_weekend",
    "cohort_month",
)

LABEL = "label_abandonment"

# Model inputs, in feature-vector order.
NUMERIC_INPUTS = (
    "duration_seconds",
    "view_count",
    "cart_count",
    "remove_count",
    "distinct_products",
    "distinct_categories",
    "distinct_brands",
    "avg_event_price",
    "max_event_price",
    "cart_value_events",
    "start_hour",
    "is_weekend",
)
CATEGORICAL_INPUTS = ("first_category", "first_price_range")

# Columns that give the label away and may never be model inputs.
LEAKING_COLUMNS = (
    "event_count",
    "purchase_count",
    "purchase_value",
    "has_purchase",
    "is_abandoned_cart",
    "has_cart",
    LABEL,
)

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
