"""DuckDB reference SQL for read-outs of the cart-feature table."""

from cartlens.operators.sessions_sql import with_sessions

CART_FEATURES_CTE = r"""
, features AS (
  SELECT *, CAST(is_abandoned_cart AS INTEGER) AS label_abandonment FROM sessions WHERE has_cart
)"""


def with_features(body: str) -> str:
    return with_sessions(CART_FEATURES_CTE + "\n" + body)


CLASS_BALANCE_SQL = with_features(r"""
SELECT label_abandonment, rows, total_rows, CAST(rows AS DOUBLE) / total_rows AS share
FROM (SELECT label_abandonment, count(*) AS rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
      FROM features GROUP BY label_abandonment)
""")

COHORT_LABEL_RATE_SQL = with_features(r"""
SELECT cohort_month, count(*) AS cart_sessions, avg(CAST(label_abandonment AS DOUBLE)) AS label_rate
FROM features GROUP BY cohort_month
""")

LEAKAGE_AUDIT_SQL = with_features(r"""
SELECT label_abandonment, count(*) AS rows,
  count(*) FILTER (WHERE distinct_products > view_count + cart_count + remove_count) AS revealing_rows,
  count(*) FILTER (WHERE event_count > view_count + cart_count + remove_count) AS event_count_reveals
FROM features GROUP BY label_abandonment
""")

CLASS_WEIGHTS_SQL = with_features(r"""
, counts AS (SELECT label_abandonment, count(*) AS n_c, CAST(sum(count(*)) OVER () AS BIGINT) AS n
             FROM features GROUP BY label_abandonment)
SELECT f.session_id, f.label_abandonment, CAST(c.n AS DOUBLE) / (2.0 * c.n_c) AS weight
FROM features f JOIN counts c USING (label_abandonment)
""")
