"""DuckDB reference SQL for the reports.

Rates are exact ratios rounded half-up to four places, computed in integers:
``((20000 * n + d) // (2 * d)) / 10000``.
"""

from cartlens.operators.cleaning_sql import with_clean
from cartlens.operators.sessions_sql import with_sessions


def rate(n: str, d: str) -> str:
    return f"CASE WHEN {d} = 0 THEN NULL ELSE ((20000 * {n} + {d}) // (2 * {d})) / 10000 END"


FUNNEL_COUNTS = """count(*) AS sessions,
  count(*) FILTER (WHERE has_view) AS view_sessions,
  count(*) FILTER (WHERE has_cart) AS cart_sessions,
  count(*) FILTER (WHERE has_purchase) AS purchase_sessions"""

FUNNEL_RATES = f"""{rate('cart_sessions', 'view_sessions')} AS view_to_cart_rate,
  {rate('purchase_sessions', 'cart_sessions')} AS cart_to_purchase_rate,
  {rate('purchase_sessions', 'view_sessions')} AS conversion_rate"""

FUNNEL_SQL = with_sessions(f"""
SELECT sessions, view_sessions, cart_sessions, purchase_sessions, {FUNNEL_RATES}
FROM (SELECT {FUNNEL_COUNTS} FROM sessions)
""")

FUNNEL_BY_START_TIME_SQL = with_sessions(f"""
SELECT is_weekend, start_hour, sessions, view_sessions, cart_sessions, purchase_sessions, {FUNNEL_RATES}
FROM (SELECT is_weekend, start_hour, {FUNNEL_COUNTS} FROM sessions GROUP BY is_weekend, start_hour)
""")

DAILY_FUNNEL_SQL = with_sessions(f"""
SELECT session_date, sessions, view_sessions, cart_sessions, purchase_sessions, abandoned_sessions, {FUNNEL_RATES}
FROM (SELECT CAST(session_start AS DATE) AS session_date, {FUNNEL_COUNTS},
        count(*) FILTER (WHERE is_abandoned_cart) AS abandoned_sessions
      FROM sessions GROUP BY CAST(session_start AS DATE))
""")

MONTHLY_CONVERSION_SQL = with_sessions(f"""
SELECT cohort_month, sessions, view_sessions, purchase_sessions,
  {rate('purchase_sessions', 'view_sessions')} AS conversion_rate
FROM (SELECT cohort_month, count(*) AS sessions,
        count(*) FILTER (WHERE has_view) AS view_sessions,
        count(*) FILTER (WHERE has_purchase) AS purchase_sessions
      FROM sessions GROUP BY cohort_month)
""")

SEGMENT_COUNTS = """count(*) FILTER (WHERE event_type = 'cart') AS carts,
  count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removals,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases"""

SEGMENT_ABANDONMENT_SQL = with_clean(f"""
SELECT category_level_1, brand, price_band, carts, removals, purchases,
  {rate('removals', 'carts')} AS removal_rate, {rate('purchases', 'carts')} AS purchase_rate
FROM (SELECT category_level_1, brand, price_band, {SEGMENT_COUNTS}
      FROM clean GROUP BY category_level_1, brand, price_band)
""")

SEGMENT_ABANDONMENT_MONTHLY_SQL = with_clean(f"""
SELECT event_month, category_level_1, brand, price_band, carts, removals, purchases,
  {rate('removals', 'carts')} AS removal_rate, {rate('purchases', 'carts')} AS purchase_rate
FROM (SELECT strftime(event_ts, '%Y-%m') AS event_month, category_level_1, brand, price_band, {SEGMENT_COUNTS}
      FROM clean GROUP BY strftime(event_ts, '%Y-%m'), category_level_1, brand, price_band)
""")

OUTCOME_PRICES_SQL = with_clean(r"""
SELECT event_type, category_level_1, price_band, events,
  CAST(CAST((micro * 2 + 10000) // 20000 AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(19,2)) AS avg_price
FROM (SELECT event_type, category_level_1, price_band, count(*) AS events,
        (CAST(sum(price) * 100 AS HUGEINT) * 20000 + count(*)) // (2 * count(*)) AS micro
      FROM clean WHERE event_type IN ('purchase', 'remove_from_cart')
      GROUP BY event_type, category_level_1, price_band)
""")

ABANDONED_CART_VALUE_MONTHLY_SQL = with_sessions(f"""
SELECT cohort_month, cart_sessions, abandoned_sessions, abandoned_value, purchased_value,
  {rate('abandoned_sessions', 'cart_sessions')} AS abandonment_share
FROM (SELECT cohort_month, count(*) AS cart_sessions,
        count(*) FILTER (WHERE is_abandoned_cart) AS abandoned_sessions,
        CAST(sum(CASE WHEN is_abandoned_cart THEN cart_value_events ELSE 0 END) AS DECIMAL(38,2)) AS abandoned_value,
        CAST(sum(CASE WHEN NOT is_abandoned_cart THEN purchase_value ELSE 0 END) AS DECIMAL(38,2)) AS purchased_value
      FROM sessions WHERE has_cart GROUP BY cohort_month)
""")

PRODUCT_ABANDONMENT_SQL = with_clean(f"""
SELECT product_id, carts, removals, purchases, cart_sessions,
  {rate('removals', 'carts')} AS removal_rate, {rate('purchases', 'carts')} AS purchase_rate
FROM (SELECT product_id, {SEGMENT_COUNTS},
        count(DISTINCT CASE WHEN event_type = 'cart' THEN session_id END) AS cart_sessions
      FROM clean GROUP BY product_id)
""")

SESSION_LENGTH_PROFILE_SQL = with_sessions(f"""
SELECT length_band, sessions, cart_sessions, purchase_sessions, abandoned_sessions, events,
  {rate('abandoned_sessions', 'cart_sessions')} AS abandonment_share,
  {rate('purchase_sessions', 'sessions')} AS purchase_share
FROM (SELECT CASE WHEN duration_seconds = 0 THEN '1_zero'
                  WHEN duration_seconds < 60 THEN '2_under_1m'
                  WHEN duration_seconds < 300 THEN '3_1m_to_5m'
                  WHEN duration_seconds < 1800 THEN '4_5m_to_30m'
                  WHEN duration_seconds < 7200 THEN '5_30m_to_2h'
                  ELSE '6_2h_or_more' END AS length_band,
        count(*) AS sessions,
        count(*) FILTER (WHERE has_cart) AS cart_sessions,
        count(*) FILTER (WHERE has_purchase) AS purchase_sessions,
        count(*) FILTER (WHERE is_abandoned_cart) AS abandoned_sessions,
        CAST(sum(event_count) AS BIGINT) AS events
      FROM sessions GROUP BY 1)
""")

TOP_ABANDONED_SEGMENTS_SQL = with_clean(f"""
SELECT category_level_1, removal_rate, purchase_rate, carts
FROM (SELECT category_level_1, brand, price_band, carts,
        {rate('removals', 'carts')} AS removal_rate, {rate('purchases', 'carts')} AS purchase_rate
      FROM (SELECT category_level_1, brand, price_band, {SEGMENT_COUNTS}
            FROM clean GROUP BY category_level_1, brand, price_band))
WHERE carts > 1000
ORDER BY removal_rate DESC NULLS LAST, category_level_1, brand, price_band
LIMIT 15
""")

DISCOUNT_EFFECT_SQL = with_clean(f"""
, per_price AS (
  SELECT product_id, price,
    count(*) FILTER (WHERE event_type = 'cart') AS carts,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM clean GROUP BY product_id, price
),
products AS (
  SELECT product_id, count(*) AS prices, max(price) AS regular_price, min(price) AS discounted_price
  FROM per_price GROUP BY product_id HAVING count(*) > 1
),
counted AS (
  SELECT p.product_id, p.prices, p.regular_price, p.discounted_price,
    CAST(sum(CASE WHEN x.price = p.regular_price THEN x.carts ELSE 0 END) AS BIGINT) AS regular_carts,
    CAST(sum(CASE WHEN x.price = p.regular_price THEN x.purchases ELSE 0 END) AS BIGINT) AS regular_purchases,
    CAST(sum(CASE WHEN x.price = p.discounted_price THEN x.carts ELSE 0 END) AS BIGINT) AS discounted_carts,
    CAST(sum(CASE WHEN x.price = p.discounted_price THEN x.purchases ELSE 0 END) AS BIGINT) AS discounted_purchases
  FROM products p JOIN per_price x USING (product_id)
  GROUP BY p.product_id, p.prices, p.regular_price, p.discounted_price
)
SELECT product_id, prices, regular_price, discounted_price, regular_carts, regular_purchases,
  discounted_carts, discounted_purchases,
  {rate('regular_purchases', 'regular_carts')} AS regular_purchase_rate,
  {rate('discounted_purchases', 'discounted_carts')} AS discounted_purchase_rate
FROM counted
""")
