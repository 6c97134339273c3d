"""DuckDB reference SQL for label changes caused by files landing after the default cutoff."""

from cartlens.operators.cleaning_sql import with_clean

LATE_FILE_LABEL_CHANGES_SQL = with_clean(r"""
, labelled AS (
  SELECT session_id, min(user_id) AS user_id,
    CASE WHEN count(*) FILTER (WHERE event_type = 'cart' AND file_modified_at < TIMESTAMP '2025-01-15 00:00:00') > 0
         THEN CASE WHEN count(*) FILTER (WHERE event_type = 'purchase' AND file_modified_at < TIMESTAMP '2025-01-15 00:00:00') > 0
                   THEN 0 ELSE 1 END END AS label_before,
    CASE WHEN count(*) FILTER (WHERE event_type = 'cart') > 0
         THEN CASE WHEN count(*) FILTER (WHERE event_type = 'purchase') > 0 THEN 0 ELSE 1 END END AS label_after,
    count(*) FILTER (WHERE file_modified_at >= TIMESTAMP '2025-01-15 00:00:00') AS late_events
  FROM clean GROUP BY session_id
)
SELECT session_id, user_id, CAST(label_before AS INTEGER) AS label_before, CAST(label_after AS INTEGER) AS label_after,
  late_events
FROM labelled WHERE label_before IS DISTINCT FROM label_after
""")
