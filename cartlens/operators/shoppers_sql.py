"""DuckDB reference SQL for what shoppers do after a session."""

from cartlens.operators.cleaning_sql import with_clean
from cartlens.operators.reports_sql import rate
from cartlens.operators.sessions_sql import with_sessions

USER_RETENTION_SQL = with_clean(f"""
, cohorts AS (SELECT user_id, min(event_ts) AS first_ts FROM clean GROUP BY user_id),
sizes AS (SELECT strftime(first_ts, '%Y-%m') AS cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY 1),
active AS (
  SELECT strftime(first_ts, '%Y-%m') AS cohort_month,
    CAST(datediff('month', first_ts, event_ts) AS INTEGER) AS months_later, count(DISTINCT user_id) AS active_users
  FROM clean JOIN cohorts USING (user_id) GROUP BY 1, 2)
SELECT cohort_month, months_later, active_users, cohort_users, {rate('active_users', 'cohort_users')} AS retention_rate
FROM active JOIN sizes USING (cohort_month)
""")

RECOVERED_CARTS_SQL = with_sessions(r"""
, bought AS (SELECT DISTINCT user_id, product_id, event_ts FROM clean WHERE event_type = 'purchase'),
carted AS (SELECT DISTINCT session_id, product_id FROM clean WHERE event_type = 'cart')
SELECT s.session_id, s.user_id, s.session_end, min(b.event_ts) AS next_purchase_ts,
  count(DISTINCT c.product_id) AS carted_products,
  count(DISTINCT c.product_id) FILTER (WHERE b.product_id = c.product_id) AS recovered_products,
  min(b.event_ts) FILTER (WHERE b.product_id = c.product_id) AS recovery_ts
FROM sessions s JOIN carted c USING (session_id)
LEFT JOIN bought b ON b.user_id = s.user_id AND b.event_ts > s.session_end
WHERE s.is_abandoned_cart
GROUP BY ALL
""")
