"""DuckDB reference SQL for the landing-line checks over the ``landing_lines`` view."""

EXPECTED = "['event_time', 'event_type', 'product_id', 'category_id', 'category_code', 'brand', 'price', 'user_id', 'user_session']"

VALIDATE_LANDING_HEADERS_SQL = f"""
WITH headers AS (
  SELECT file_name, starts_with(line, chr(65279)) AS has_bom,
    string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', ''), ',') AS header
  FROM landing_lines WHERE line_no = 1
),
stats AS (
  SELECT file_name,
    coalesce(bool_and(ends_with(line, chr(13))) FILTER (WHERE line <> ''), false) AS crlf,
    count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') AS data_lines
  FROM landing_lines GROUP BY file_name
)
SELECT s.file_name, coalesce(h.has_bom, false) AS has_bom, s.crlf,
  coalesce(h.header = {EXPECTED}, false) AS header_ok,
  coalesce(list_filter({EXPECTED}, lambda x: NOT list_contains(h.header, x)), {EXPECTED}) AS missing_columns,
  coalesce(list_filter(h.header, lambda x: NOT list_contains({EXPECTED}, x)), []) AS extra_columns,
  coalesce(list_sort(h.header) = list_sort({EXPECTED}) AND h.header <> {EXPECTED}, false) AS reordered,
  s.data_lines
FROM stats s LEFT JOIN headers h USING (file_name)
"""

MALFORMED_LANDING_LINES_SQL = r"""
WITH data AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text
  FROM landing_lines WHERE line_no > 1
),
counted AS (
  SELECT file_name, line_no, text,
    regexp_replace(text, '(^|,)"([^"]|"")*"', '\1', 'g') AS unquoted
  FROM data WHERE text <> ''
)
SELECT file_name, line_no, CAST(length(unquoted) - length(replace(unquoted, ',', '')) + 1 AS INTEGER) AS field_count,
  text AS line
FROM counted
WHERE length(unquoted) - length(replace(unquoted, ',', '')) + 1 <> 9
"""
