"""DuckDB reference SQL for the data-quality read-outs."""

from cartlens.operators.cleaning_sql import with_clean

ROWS_PER_FILE_SQL = with_clean("SELECT source_file, count(*) AS clean_rows FROM clean GROUP BY source_file")

LANDING_FILE_PROFILE_SQL = with_clean(r"""
, ok AS (
  SELECT *, r_valid_time AND r_valid_event_type AND r_valid_product AND r_valid_user
            AND r_session_present AND r_valid_price AS passes
  FROM enriched)
SELECT source_file, file_modified_at, raw_rows, clean_rows, raw_rows - clean_rows AS rejected_rows,
  min_event_ts, max_event_ts,
  CAST(date_diff('day', CAST(min_event_ts AS DATE), CAST(file_modified_at AS DATE)) AS INTEGER) AS days_behind
FROM (SELECT source_file, min(file_modified_at) AS file_modified_at, count(*) AS raw_rows,
        count(*) FILTER (WHERE passes) AS clean_rows,
        min(event_ts) FILTER (WHERE passes) AS min_event_ts,
        max(event_ts) FILTER (WHERE passes) AS max_event_ts
      FROM ok GROUP BY source_file)
""")

REPEATED_EVENT_COUNTS_SQL = with_clean(r"""
SELECT raw_event_time AS event_time, raw_event_type AS event_type, raw_product_id AS product_id,
  raw_category_id AS category_id, raw_category_code AS category_code, raw_brand AS brand,
  raw_price AS price, raw_user_id AS user_id, raw_user_session AS user_session,
  count(*) AS copies, count(DISTINCT source_file) AS files, min(source_file) AS first_file
FROM clean
GROUP BY raw_event_time, raw_event_type, raw_product_id, raw_category_id, raw_category_code,
  raw_brand, raw_price, raw_user_id, raw_user_session
HAVING count(*) > 1
""")

SESSION_ID_TEXT_SPLITS_SQL = with_clean(r"""
SELECT user_id, user_session, count(DISTINCT session_id) AS sessions,
  list_sort(list(DISTINCT trim(raw_user_id, ' '))) AS id_texts, count(*) AS events
FROM clean GROUP BY user_id, user_session
HAVING count(DISTINCT session_id) > 1
""")

DAILY_EVENT_TYPE_COUNTS_SQL = with_clean(r"""
SELECT event_date, event_type, count(*) AS events, count(DISTINCT session_id) AS sessions,
  count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products
FROM clean GROUP BY event_date, event_type
""")
