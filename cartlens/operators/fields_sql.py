"""DuckDB reference SQL for the per-value profiles of raw fields."""

from cartlens.operators.cleaning_sql import with_clean

EVENT_TIME_VALUES_SQL = with_clean(r"""
SELECT DISTINCT raw_event_time AS event_time, event_ts FROM typed WHERE raw_event_time IS NOT NULL
""")

ID_VALUES_SQL = with_clean(r"""
SELECT DISTINCT 'product_id' AS id_column, raw_product_id AS raw, product_id AS value FROM typed WHERE raw_product_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'category_id', raw_category_id, category_id FROM typed WHERE raw_category_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'user_id', raw_user_id, user_id FROM typed WHERE raw_user_id IS NOT NULL
""")

PRICE_VALUES_SQL = with_clean(r"""
SELECT DISTINCT raw_price AS raw, price, coalesce(price > 0, false) AS valid FROM typed WHERE raw_price IS NOT NULL
""")

PRICE_BAND_VALUES_SQL = with_clean(r"""
SELECT DISTINCT raw_price AS raw, price, price_band FROM enriched WHERE raw_price IS NOT NULL
""")

TEXT_FIELD_VALUES_SQL = with_clean(r"""
SELECT DISTINCT 'event_type' AS field, raw_event_type AS raw, event_type AS normalized FROM typed
UNION ALL SELECT DISTINCT 'category_code', raw_category_code, category_code FROM typed
UNION ALL SELECT DISTINCT 'brand', raw_brand, brand FROM typed
UNION ALL SELECT DISTINCT 'user_session', raw_user_session, user_session FROM typed
""")

SESSION_KEY_VALUES_SQL = with_clean(r"""
SELECT DISTINCT raw_user_id AS user_id, raw_user_session AS user_session, session_id FROM typed
""")

CATEGORY_LEVEL_VALUES_SQL = with_clean(r"""
SELECT DISTINCT raw_category_code AS raw, category_code, category_level_1, category_level_2 FROM enriched
""")

EVENT_CALENDAR_VALUES_SQL = with_clean(r"""
SELECT DISTINCT event_ts, event_date, event_year, event_month, event_hour,
  CAST(dayofweek(event_ts) + 1 AS INTEGER) AS day_of_week,
  dayofweek(event_ts) IN (0, 6) AS is_weekend,
  strftime(event_ts, '%Y-%m') AS month_label
FROM enriched WHERE event_ts IS NOT NULL
""")
