"""DuckDB reference SQL for typing, rules and quarantine of raw events.

The common table expressions below restate the cleaning rules over the
``shop_events`` view: trimming removes spaces only, the event time needs the
``yyyy-MM-dd HH:mm:ss`` layout and a zone (``UTC`` or an offset), ids are plain
integers, prices are decimals rounded half-up to cents.  All times are UTC.
"""

TYPED_EVENTS_CTE = r"""
typed AS (
  SELECT
    event_time AS raw_event_time, event_type AS raw_event_type, product_id AS raw_product_id,
    category_id AS raw_category_id, category_code AS raw_category_code, brand AS raw_brand,
    price AS raw_price, user_id AS raw_user_id, user_session AS raw_user_session,
    source_file,
    file_modified_at AT TIME ZONE 'UTC' AS file_modified_at,
    CASE WHEN regexp_full_match(trim(event_time, ' '),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} (UTC|[+-][0-9]{2}:[0-9]{2})')
      THEN try_strptime(substr(trim(event_time, ' '), 1, 19), '%Y-%m-%d %H:%M:%S')
           - to_minutes(CASE WHEN substr(trim(event_time, ' '), 21) = 'UTC' THEN 0
                             ELSE (CASE WHEN substr(trim(event_time, ' '), 21, 1) = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr(trim(event_time, ' '), 22, 2) AS INTEGER) * 60
                                     + CAST(substr(trim(event_time, ' '), 25, 2) AS INTEGER))
                        END)
    END AS event_ts,
    lower(trim(event_type, ' ')) AS event_type,
    CASE WHEN regexp_full_match(trim(product_id, ' '), '[+-]?[0-9]+')
      THEN TRY_CAST(trim(product_id, ' ') AS BIGINT) END AS product_id,
    CASE WHEN regexp_full_match(trim(category_id, ' '), '[+-]?[0-9]+')
      THEN TRY_CAST(trim(category_id, ' ') AS BIGINT) END AS category_id,
    coalesce(nullif(lower(trim(category_code, ' ')), ''), 'unknown') AS category_code,
    coalesce(nullif(lower(trim(brand, ' ')), ''), 'unknown') AS brand,
    CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(price, ' ') AS DECIMAL(18,2)) END AS price,
    CASE WHEN regexp_full_match(trim(user_id, ' '), '[+-]?[0-9]+')
      THEN TRY_CAST(trim(user_id, ' ') AS BIGINT) END AS user_id,
    nullif(trim(user_session, ' '), '') AS user_session,
    sha256(concat_ws('|', trim(user_id, ' '), trim(user_session, ' '))) AS session_id
  FROM shop_events
),
enriched AS (
  SELECT *,
    string_split(category_code, '.')[1] AS category_level_1,
    string_split(category_code, '.')[2] AS category_level_2,
    CASE WHEN price IS NULL THEN NULL
         WHEN price < 10 THEN '01_bajo_<10'
         WHEN price < 50 THEN '02_medio_10_49.99'
         WHEN price < 100 THEN '03_alto_50_99.99'
         ELSE '04_premium_>=100' END AS price_band,
    CAST(event_ts AS DATE) AS event_date,
    CAST(year(event_ts) AS INTEGER) AS event_year,
    CAST(month(event_ts) AS INTEGER) AS event_month,
    CAST(hour(event_ts) AS INTEGER) AS event_hour,
    event_ts IS NOT NULL AS r_valid_time,
    coalesce(event_type IN ('view', 'cart', 'remove_from_cart', 'purchase'), false) AS r_valid_event_type,
    product_id IS NOT NULL AS r_valid_product,
    user_id IS NOT NULL AS r_valid_user,
    user_session IS NOT NULL AS r_session_present,
    coalesce(price > 0, false) AS r_valid_price
  FROM typed
),
clean AS (
  SELECT * FROM enriched
  WHERE r_valid_time AND r_valid_event_type AND r_valid_product AND r_valid_user
    AND r_session_present AND r_valid_price
)"""


def with_clean(body: str) -> str:
    """A statement over the ``typed``, ``enriched`` and ``clean`` relations."""
    return "WITH " + TYPED_EVENTS_CTE.strip() + "\n" + body.strip() + "\n"


RULE_VIOLATION_COUNTS_SQL = with_clean(r"""
, totals AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE NOT r_valid_time) AS valid_time,
    count(*) FILTER (WHERE NOT r_valid_event_type) AS valid_event_type,
    count(*) FILTER (WHERE NOT r_valid_product) AS valid_product,
    count(*) FILTER (WHERE NOT r_valid_user) AS valid_user,
    count(*) FILTER (WHERE NOT r_session_present) AS session_present,
    count(*) FILTER (WHERE NOT r_valid_price) AS valid_price
  FROM enriched)
SELECT 'valid_time' AS rule, valid_time AS failing_rows, n - valid_time AS passing_rows FROM totals
UNION ALL SELECT 'valid_event_type', valid_event_type, n - valid_event_type FROM totals
UNION ALL SELECT 'valid_product', valid_product, n - valid_product FROM totals
UNION ALL SELECT 'valid_user', valid_user, n - valid_user FROM totals
UNION ALL SELECT 'session_present', session_present, n - session_present FROM totals
UNION ALL SELECT 'valid_price', valid_price, n - valid_price FROM totals
""")

REJECTED_EVENTS_SQL = with_clean(r"""
SELECT raw_event_time AS event_time, raw_event_type AS event_type, raw_product_id AS product_id,
  raw_category_id AS category_id, raw_category_code AS category_code, raw_brand AS brand,
  raw_price AS price, raw_user_id AS user_id, raw_user_session AS user_session, source_file,
  list_filter([
    CASE WHEN NOT r_valid_time THEN 'valid_time' END,
    CASE WHEN NOT r_valid_event_type THEN 'valid_event_type' END,
    CASE WHEN NOT r_valid_product THEN 'valid_product' END,
    CASE WHEN NOT r_valid_user THEN 'valid_user' END,
    CASE WHEN NOT r_session_present THEN 'session_present' END,
    CASE WHEN NOT r_valid_price THEN 'valid_price' END], lambda x: x IS NOT NULL) AS failed_rules
FROM enriched
WHERE NOT (r_valid_time AND r_valid_event_type AND r_valid_product AND r_valid_user
           AND r_session_present AND r_valid_price)
""")
