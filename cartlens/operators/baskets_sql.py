"""DuckDB reference SQL for baskets, open carts and waiting times."""

from cartlens.operators.cleaning_sql import with_clean

PRODUCTS_CARTED_TOGETHER_SQL = with_clean("""
, baskets AS (SELECT DISTINCT session_id, product_id FROM clean WHERE event_type IN ('cart', 'purchase')),
support AS (SELECT product_id, count(*) AS sessions FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions_both
  FROM baskets a JOIN baskets b ON a.session_id = b.session_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, sessions_both, a.sessions AS sessions_a, b.sessions AS sessions_b,
  CAST(sessions_both AS DOUBLE) * (SELECT count(DISTINCT session_id) FROM baskets)
    / (CAST(a.sessions AS DOUBLE) * b.sessions) AS lift
FROM pairs JOIN support a ON a.product_id = product_a JOIN support b ON b.product_id = product_b
""")

TIME_TO_PURCHASE_SQL = with_clean("""
, carted AS (SELECT user_id, product_id, min(event_ts) AS start FROM clean WHERE event_type = 'cart' GROUP BY ALL),
cases AS (
  SELECT start, (SELECT min(event_ts) FROM clean c
                 WHERE event_type = 'purchase' AND c.user_id = carted.user_id AND c.product_id = carted.product_id
                   AND event_ts >= start) AS bought_ts
  FROM carted),
waits AS (
  SELECT strftime(start, '%Y-%m') AS cart_month, bought_ts IS NOT NULL AS done,
    (epoch_us(coalesce(bought_ts, (SELECT max(event_ts) FROM clean))) - epoch_us(start)) // 60000000 AS minutes
  FROM cases),
steps AS (SELECT cart_month, minutes, count(*) AS bought FROM waits WHERE done GROUP BY ALL),
risks AS (
  SELECT *, (SELECT count(*) FROM waits w WHERE w.cart_month = steps.cart_month AND w.minutes >= steps.minutes) AS at_risk
  FROM steps)
SELECT cart_month, minutes, at_risk, bought,
  product(1 - bought / at_risk) OVER (PARTITION BY cart_month ORDER BY minutes) AS open_share
FROM risks
""")

OPEN_CARTS_SQL = with_clean("""
, last_cart AS (
  SELECT user_id, product_id, event_ts AS added_ts, min(price) AS price
  FROM clean WHERE event_type = 'cart' GROUP BY user_id, product_id, event_ts
  QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_ts DESC) = 1)
SELECT user_id, product_id, added_ts, price FROM last_cart l
WHERE added_ts > (SELECT max(event_ts) FROM clean) - INTERVAL 30 DAYS
  AND NOT EXISTS (
    SELECT 1 FROM clean c WHERE c.event_type IN ('remove_from_cart', 'purchase')
      AND c.user_id = l.user_id AND c.product_id = l.product_id AND c.event_ts >= l.added_ts)
""")
