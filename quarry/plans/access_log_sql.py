"""Reference SQL (DuckDB dialect) for the access-log parse and line bookkeeping.

Written independently of the Spark expressions: RE2 patterns without
possessive quantifiers, ``split_part`` for request tokens and ``strptime``
for the timestamp.  White space is the Java class (space, tab, line feed,
vertical tab, form feed, carriage return), spelled out because RE2's
white-space class leaves out the vertical tab.  Tests run it over the same
tables, registered as views named after them, and compare the results with
the Spark queries.
Timestamps come out as UTC wall-clock TIMESTAMP values.
"""

# Parsed requests: origin, arrival, the eight fields and the strict flag.
PARSED_REQUESTS_SQL = r"""
SELECT
  log_file,
  line_no,
  arrived_at,
  value,
  NULLIF(regexp_extract(value, '^([^ \t\n\x0b\f\r]+)', 1), '') AS ip,
  CASE WHEN ts_text <> '' THEN
    make_timestamp(epoch_us(try_strptime(ts_text, '%d/%b/%Y:%H:%M:%S %z')))
  END AS timestamp,
  CASE WHEN has_request AND request <> '-' THEN NULLIF(split_part(request, ' ', 1), '') END AS method,
  CASE WHEN has_request AND request <> '-' THEN NULLIF(split_part(request, ' ', 2), '') END AS url,
  TRY_CAST(NULLIF(regexp_extract(value, '^[^"]*"(?:[^"\\]|\\+[^\\])*" (\d{3})', 1), '') AS INTEGER) AS status,
  TRY_CAST(NULLIF(regexp_extract(value, '^[^"]*"(?:[^"\\]|\\+[^\\])*" \d{3} (\d+|-)', 1), '') AS BIGINT) AS bytes,
  CASE WHEN regexp_matches(value, '^[^"]*"(?:[^"\\]|\\+[^\\])*" \d{3} (?:\d+|-) "(?:[^"\\]|\\+[^\\])*"')
    THEN regexp_extract(value, '^[^"]*"(?:[^"\\]|\\+[^\\])*" \d{3} (?:\d+|-) "((?:[^"\\]|\\+[^\\])*)"', 1)
  END AS referer,
  CASE WHEN regexp_matches(value, '^[^"]*"(?:[^"\\]|\\+[^\\])*" \d{3} (?:\d+|-) "(?:[^"\\]|\\+[^\\])*" "(?:[^"\\]|\\+[^\\])*"')
    THEN regexp_extract(value, '^[^"]*"(?:[^"\\]|\\+[^\\])*" \d{3} (?:\d+|-) "(?:[^"\\]|\\+[^\\])*" "((?:[^"\\]|\\+[^\\])*)"', 1)
  END AS user_agent,
  COALESCE(
    regexp_full_match(
      regexp_replace(value, '[\s\x0b\x{85}\x{a0}\x{2028}\x{2029}]+$', ''),
      '(?s)[^ \t\n\x0b\f\r]+ [^ \t\n\x0b\f\r]+ [^ \t\n\x0b\f\r]+ \[\d{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] "(([^ "\\]|\\+[^ \\])+\\*|\\+) (([^ "\\]|\\+[^ \\])+\\*|\\+) ([^ "\\]|\\+[^ \\])+" \d{3} (\d+|-)( "([^"\\]|\\+[^\\])*" "([^"\\]|\\+[^\\])*"( .*)?)?'
    )
    AND try_strptime(ts_text, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL,
    FALSE
  ) AS valid
FROM (
  SELECT *,
    regexp_extract(value, '\[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]', 1) AS ts_text,
    regexp_matches(value, '^[^"]*"(?:[^"\\]|\\+[^\\])*"') AS has_request,
    regexp_extract(value, '^[^"]*"((?:[^"\\]|\\+[^\\])*)"', 1) AS request
  FROM access_log
) raw
"""

_WITH = "WITH requests AS (" + PARSED_REQUESTS_SQL + ")\n"

PARSE_SQL = _WITH + """
SELECT log_file, line_no, ip, timestamp, method, url, status, bytes, referer, user_agent FROM requests
"""

PARSE_STRICT_SQL = _WITH + """
SELECT log_file, line_no, ip, timestamp, method, url, status, bytes, referer, user_agent
FROM requests WHERE valid
"""

REJECTS_SQL = _WITH + """
SELECT log_file, line_no, make_timestamp(epoch_us(arrived_at)) AS arrived_at, value FROM requests WHERE NOT valid
"""

# Each rejected line is cut from the left, part by part.
REJECT_REASONS_SQL = _WITH + r"""
, rejected AS (
  SELECT log_file, arrived_at, ts_text, regexp_replace(value, '[\s\x0b\x{85}\x{a0}\x{2028}\x{2029}]+$', '') AS line
  FROM (SELECT *, regexp_extract(value, '\[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]', 1) AS ts_text
        FROM requests WHERE NOT valid)
),
parts AS (
  SELECT *, regexp_extract(line, '^[^ \t\n\x0b\f\r]+ [^ \t\n\x0b\f\r]+ [^ \t\n\x0b\f\r]+') AS client FROM rejected
),
after_client AS (
  SELECT *, substr(line, length(client) + 1) AS rest FROM parts
),
after_time AS (
  SELECT *, substr(rest, 30) AS asked FROM after_client
),
after_request AS (
  SELECT *, regexp_extract(asked, '^ "(?:[^"\\]|\\+[^\\])*"') AS request FROM after_time
)
SELECT reason, count(*)::BIGINT AS lines, count(DISTINCT log_file)::BIGINT AS log_files,
  make_timestamp(epoch_us(max(arrived_at))) AS last_arrived_at
FROM (
  SELECT log_file, arrived_at, CASE
    WHEN line = '' THEN 'empty'
    WHEN client = '' THEN 'client'
    WHEN ts_text = '' OR NOT starts_with(rest, ' [' || ts_text || ']')
      OR try_strptime(ts_text, '%d/%b/%Y:%H:%M:%S %z') IS NULL THEN 'timestamp'
    WHEN request = '' OR len(string_split(request[3:-2], ' ')) <> 3 OR list_contains(string_split(request[3:-2], ' '), '')
      THEN 'request'
    WHEN NOT regexp_matches(substr(asked, length(request) + 1), '^ \d{3} (\d+|-)( |$)') THEN 'response'
    ELSE 'ending' END AS reason
  FROM after_request
) GROUP BY reason
"""

ROW_COUNT_SQL = _WITH + """
SELECT
  count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE valid)::BIGINT AS valid_rows,
  count(*) FILTER (WHERE NOT valid)::BIGINT AS rejected_rows,
  (SELECT count(*) FROM (SELECT DISTINCT log_file, line_no FROM access_log))::BIGINT AS distinct_lines
FROM requests
"""

LINES_DEDUP_SQL = """
SELECT log_file, line_no,
  arg_min(value, arrived_at) AS value,
  make_timestamp(epoch_us(min(arrived_at))) AS first_arrived_at,
  count(*)::BIGINT AS deliveries
FROM access_log GROUP BY log_file, line_no
"""

DUPLICATE_DELIVERIES_SQL = """
WITH per_line AS (
  SELECT log_file, line_no, count(*) AS n FROM access_log GROUP BY log_file, line_no
),
copies AS (
  SELECT log_file, line_no, sum(c - 1) AS copies
  FROM (SELECT log_file, line_no, arrived_at, value, count(*) AS c
        FROM access_log GROUP BY log_file, line_no, arrived_at, value)
  GROUP BY log_file, line_no
)
SELECT p.log_file,
  count(*)::BIGINT AS repeated_lines,
  sum(p.n - 1)::BIGINT AS extra_rows,
  sum(c.copies)::BIGINT AS exact_copies
FROM per_line p JOIN copies c USING (log_file, line_no)
WHERE p.n >= 2
GROUP BY p.log_file
"""

ARRIVAL_LAG_SQL = _WITH + """
SELECT log_file,
  count(*)::BIGINT AS rows,
  count(timestamp)::BIGINT AS stamped_rows,
  count(*) FILTER (WHERE lag > 3600)::BIGINT AS late_rows,
  count(*) FILTER (WHERE lag < 0)::BIGINT AS early_rows,
  max(lag) AS max_lag_seconds
FROM (SELECT log_file, timestamp,
        (epoch_us(arrived_at) - epoch_us(timestamp)) / 1e6 AS lag FROM requests)
GROUP BY log_file
"""

INGEST_AUDIT_SQL = _WITH + """
SELECT log_file,
  count(*)::BIGINT AS rows,
  count(DISTINCT line_no)::BIGINT AS distinct_lines,
  count(*) FILTER (WHERE valid)::BIGINT AS valid_rows,
  count(*) FILTER (WHERE NOT valid)::BIGINT AS rejected_rows,
  max(line_no) AS max_line_no,
  make_timestamp(epoch_us(min(arrived_at))) AS first_arrival,
  make_timestamp(epoch_us(max(arrived_at))) AS last_arrival
FROM requests GROUP BY log_file
"""

SERVER_LOAD_SQL = _WITH + """
SELECT regexp_extract(log_file, '^(.*)/[^/]*$', 1) AS server,
  CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS day,
  count(*)::BIGINT AS rows,
  count(DISTINCT (log_file, line_no))::BIGINT AS distinct_lines,
  count(*) FILTER (WHERE valid)::BIGINT AS valid_rows
FROM requests GROUP BY 1, 2
"""
