"""Reference SQL (DuckDB dialect) for the traffic reports.

Each statement starts from the independently written parse in
``access_log_sql.PARSED_REQUESTS_SQL``.  UTC calendar parts come from the
UTC wall-clock timestamp the parse yields.  Ascending orders spell out
NULLS FIRST, which DuckDB does not default to.
"""

from quarry.plans.access_log_sql import PARSED_REQUESTS_SQL

_WITH = "WITH requests AS (" + PARSED_REQUESTS_SQL + ")\n"

METHODS_SQL = _WITH + """
SELECT method, count(*)::BIGINT AS count FROM requests GROUP BY method
ORDER BY count DESC, method ASC NULLS FIRST
"""

STATUS_CODES_SQL = _WITH + """
SELECT status, count(*)::BIGINT AS count FROM requests GROUP BY status
ORDER BY count DESC, status ASC NULLS FIRST
"""

TOP_IPS_SQL = _WITH + """
SELECT ip, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS total_bytes
FROM requests GROUP BY ip ORDER BY requests DESC, ip ASC NULLS FIRST LIMIT 10
"""

HOURLY_TRAFFIC_SQL = _WITH + """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour, count(*)::BIGINT AS requests
FROM requests GROUP BY 1 ORDER BY hour ASC NULLS FIRST
"""

HOURLY_TRAFFIC_LA_SQL = _WITH + """
SELECT CAST(hour(timezone('America/Los_Angeles', timezone('UTC', timestamp))) AS INTEGER) AS hour,
  count(*)::BIGINT AS requests
FROM requests GROUP BY 1 ORDER BY hour ASC NULLS FIRST
"""

TOP_URLS_SQL = _WITH + """
SELECT url, count(*)::BIGINT AS hits FROM requests GROUP BY url
ORDER BY hits DESC, url ASC NULLS FIRST LIMIT 10
"""

TOP_PATHS_SQL = _WITH + """
SELECT split_part(url, '?', 1) AS path, count(*)::BIGINT AS hits, count(DISTINCT url)::BIGINT AS distinct_urls
FROM requests WHERE url IS NOT NULL GROUP BY 1 ORDER BY hits DESC, path ASC LIMIT 10
"""

TOP_IPS_BY_BYTES_SQL = _WITH + """
SELECT ip, sum(bytes)::BIGINT AS total_bytes, count(*)::BIGINT AS requests
FROM requests WHERE ip IS NOT NULL GROUP BY ip
ORDER BY total_bytes DESC NULLS LAST, ip ASC LIMIT 10
"""

STATUS_CLASSES_DAILY_SQL = _WITH + """
SELECT day, status_class, requests, requests / sum(requests) OVER (PARTITION BY day) AS share
FROM (
  SELECT CAST(timestamp AS DATE) AS day,
    CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' END AS status_class,
    count(*)::BIGINT AS requests
  FROM requests GROUP BY 1, 2
)
"""

DAILY_TRAFFIC_SQL = _WITH + """
SELECT CAST(timestamp AS DATE) AS day, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS total_bytes,
  count(DISTINCT ip)::BIGINT AS distinct_clients,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS server_errors
FROM requests GROUP BY 1
"""

BUSIEST_MINUTES_SQL = _WITH + """
SELECT date_trunc('minute', timestamp) AS minute, count(*)::BIGINT AS requests,
  count(DISTINCT ip)::BIGINT AS distinct_clients
FROM requests WHERE timestamp IS NOT NULL GROUP BY 1 ORDER BY requests DESC, minute ASC LIMIT 10
"""

METHOD_STATUS_MATRIX_SQL = _WITH + """
SELECT method,
  count(*) FILTER (WHERE status BETWEEN 100 AND 199)::BIGINT AS c1xx,
  count(*) FILTER (WHERE status BETWEEN 200 AND 299)::BIGINT AS c2xx,
  count(*) FILTER (WHERE status BETWEEN 300 AND 399)::BIGINT AS c3xx,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS c4xx,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS c5xx,
  count(*) FILTER (WHERE status IS NULL OR status < 100 OR status > 599)::BIGINT AS c_other
FROM requests GROUP BY method
"""

WEEKDAY_HOUR_HEATMAP_SQL = _WITH + """
SELECT CAST(isodow(timestamp) AS INTEGER) AS weekday, CAST(hour(timestamp) AS INTEGER) AS hour,
  count(*)::BIGINT AS requests
FROM requests WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

TOP_URLS_DAILY_SQL = _WITH + """
SELECT day, CAST(rank AS INTEGER) AS rank, url, hits FROM (
  SELECT day, url, hits, row_number() OVER (PARTITION BY day ORDER BY hits DESC, url ASC) AS rank
  FROM (SELECT CAST(timestamp AS DATE) AS day, url, count(*)::BIGINT AS hits
        FROM requests WHERE timestamp IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 3
"""

TOP_IPS_DAILY_SQL = _WITH + """
SELECT day, CAST(rank AS INTEGER) AS rank, ip, requests, total_bytes FROM (
  SELECT day, ip, requests, total_bytes,
    row_number() OVER (PARTITION BY day ORDER BY requests DESC, ip ASC) AS rank
  FROM (SELECT CAST(timestamp AS DATE) AS day, ip, count(*)::BIGINT AS requests,
          sum(bytes)::BIGINT AS total_bytes
        FROM requests WHERE timestamp IS NOT NULL AND ip IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 5
"""

TOP_NETWORKS_SQL = _WITH + """
SELECT network, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS clients FROM (
  SELECT ip, regexp_extract(ip, '^([0-9]+\\.[0-9]+\\.[0-9]+)\\.', 1) || '.0/24' AS network
  FROM requests
  WHERE regexp_full_match(ip, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+')
    AND TRY_CAST(split_part(ip, '.', 1) AS INTEGER) <= 255 AND TRY_CAST(split_part(ip, '.', 2) AS INTEGER) <= 255
    AND TRY_CAST(split_part(ip, '.', 3) AS INTEGER) <= 255 AND TRY_CAST(split_part(ip, '.', 4) AS INTEGER) <= 255
) GROUP BY network ORDER BY requests DESC, network ASC LIMIT 10
"""

ERROR_BURST_HOURS_SQL = _WITH + """
SELECT * FROM (
  SELECT date_trunc('hour', timestamp) AS hour_start, count(*)::BIGINT AS requests,
    count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS server_errors,
    (count(*) FILTER (WHERE status BETWEEN 500 AND 599)) / count(*) AS error_share
  FROM requests WHERE timestamp IS NOT NULL GROUP BY 1
) WHERE server_errors >= 5 AND error_share >= 0.05
"""

CONTENT_TYPES_SQL = _WITH + """
SELECT extension, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS total_bytes FROM (
  SELECT bytes,
    CASE WHEN regexp_matches(seg, '\\.[^.]+$') THEN lower(regexp_extract(seg, '\\.([^.]+)$', 1))
         ELSE '(none)' END AS extension
  FROM (SELECT bytes, regexp_extract(split_part(url, '?', 1), '([^/]*)$', 1) AS seg
        FROM requests WHERE url IS NOT NULL)
) GROUP BY extension
"""

URL_ERROR_RATES_SQL = _WITH + """
SELECT path, requests, client_errors, server_errors, (client_errors + server_errors) / requests AS error_rate
FROM (
  SELECT split_part(url, '?', 1) AS path, count(*)::BIGINT AS requests,
    count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS client_errors,
    count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS server_errors
  FROM requests WHERE url IS NOT NULL AND status IS NOT NULL GROUP BY 1
) WHERE requests >= 100
"""

_REFERER_HOST = """
  CASE WHEN strpos(referer, '://') > 0 THEN
    NULLIF(lower(regexp_extract(substr(referer, strpos(referer, '://') + 3), '^([^/?#:]*)', 1)), '')
  END
"""

TOP_REFERER_HOSTS_SQL = _WITH + f"""
SELECT referer_host, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS distinct_clients
FROM (SELECT ip, {_REFERER_HOST} AS referer_host FROM requests)
WHERE referer_host IS NOT NULL GROUP BY 1 ORDER BY requests DESC, referer_host ASC LIMIT 10
"""

TOP_USER_AGENTS_SQL = _WITH + """
SELECT user_agent, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS distinct_clients
FROM requests WHERE user_agent IS NOT NULL GROUP BY 1 ORDER BY requests DESC, user_agent ASC LIMIT 10
"""

BOT_TRAFFIC_SHARE_SQL = _WITH + """
SELECT day, requests, bot_requests, bot_requests / requests AS bot_share FROM (
  SELECT CAST(timestamp AS DATE) AS day, count(*)::BIGINT AS requests,
    count(*) FILTER (WHERE regexp_matches(lower(user_agent), 'bot|spider|crawl'))::BIGINT AS bot_requests
  FROM requests WHERE timestamp IS NOT NULL GROUP BY 1
)
"""

NEW_VS_RETURNING_DAILY_SQL = _WITH + """
SELECT day, count(*)::BIGINT AS active_clients,
  count(*) FILTER (WHERE day = first_day)::BIGINT AS new_clients,
  count(*) FILTER (WHERE day <> first_day)::BIGINT AS returning_clients
FROM (
  SELECT DISTINCT CAST(timestamp AS DATE) AS day, ip,
    min(CAST(timestamp AS DATE)) OVER (PARTITION BY ip) AS first_day
  FROM requests WHERE ip IS NOT NULL AND timestamp IS NOT NULL
) GROUP BY day
"""

TRAFFIC_ANOMALIES_SQL = _WITH.rstrip() + """,
counts AS (
  SELECT date_trunc('hour', timestamp) AS hour_start, count(*)::BIGINT AS requests
  FROM requests WHERE timestamp IS NOT NULL GROUP BY 1
),
grid AS (
  SELECT unnest(generate_series(
    CAST(CAST(min(hour_start) AS DATE) AS TIMESTAMP),
    CAST(CAST(max(hour_start) AS DATE) AS TIMESTAMP) + INTERVAL 23 HOUR,
    INTERVAL 1 HOUR)) AS hour_start
  FROM counts
),
series AS (
  SELECT g.hour_start, COALESCE(c.requests, 0)::BIGINT AS requests
  FROM grid g LEFT JOIN counts c USING (hour_start)
),
scored AS (
  SELECT hour_start, requests,
    avg(requests) OVER (PARTITION BY hour(hour_start)) AS mean_requests,
    stddev_pop(requests) OVER (PARTITION BY hour(hour_start)) AS std_requests
  FROM series
)
SELECT hour_start, requests, mean_requests, std_requests,
  (requests - mean_requests) / std_requests AS z_score
FROM scored WHERE std_requests > 0 AND abs((requests - mean_requests) / std_requests) > 3
"""
