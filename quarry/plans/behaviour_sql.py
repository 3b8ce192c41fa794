"""Reference SQL (DuckDB dialect) for the client-behaviour queries that SQL
states exactly: profiles, sessions, page transitions and the label audit.
Sessions here use a plain per-client window (lag, then a running count of
session starts), the obvious single-machine formulation.
"""

from quarry.plans.access_log_sql import PARSED_REQUESTS_SQL

_WITH = "WITH requests AS (" + PARSED_REQUESTS_SQL + ")\n"

CLIENT_PROFILE_SQL = _WITH + """
SELECT ip, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS total_bytes,
  min(timestamp) AS first_seen, max(timestamp) AS last_seen,
  count(DISTINCT split_part(url, '?', 1))::BIGINT AS distinct_paths,
  count(*) FILTER (WHERE status >= 400)::BIGINT AS error_requests,
  count(DISTINCT user_agent)::BIGINT AS user_agents,
  count(*) FILTER (WHERE method = 'HEAD')::BIGINT AS head_requests
FROM requests WHERE ip IS NOT NULL GROUP BY ip
"""

SESSIONS_SQL = _WITH + """
SELECT ip, CAST(session_index AS INTEGER) AS session_index, min(timestamp) AS session_start,
  max(timestamp) AS session_end, count(*)::BIGINT AS requests,
  count(DISTINCT split_part(url, '?', 1))::BIGINT AS distinct_paths
FROM (
  SELECT ip, timestamp, url,
    sum(starts) OVER (PARTITION BY ip ORDER BY timestamp, starts DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index
  FROM (
    SELECT ip, timestamp, url,
      CASE WHEN lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp) IS NULL
             OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp))
                > 1800 * 1000000
           THEN 1 ELSE 0 END AS starts
    FROM requests WHERE ip IS NOT NULL AND timestamp IS NOT NULL
  )
) GROUP BY ip, session_index
"""

PAGE_TRANSITIONS_SQL = _WITH + """
SELECT from_path, to_path, count(*)::BIGINT AS transitions, count(DISTINCT ip)::BIGINT AS clients
FROM (
  SELECT ip, split_part(url, '?', 1) AS to_path,
    COALESCE(NULLIF(regexp_extract(after, '^[^/?#:]*([^?#]*)', 1), ''), '/') AS from_path,
    lower(regexp_extract(after, '^([^/?#:]*)', 1)) AS host
  FROM (SELECT ip, url, CASE WHEN strpos(referer, '://') > 0
                             THEN substr(referer, strpos(referer, '://') + 3) END AS after
        FROM requests)
  WHERE url IS NOT NULL
) WHERE host = 'shop.example.com'
GROUP BY from_path, to_path
"""

LABEL_CONFLICTS_SQL = """
SELECT ip, count(*)::BIGINT AS labels,
  arg_max(is_bot, (labeled_at, is_bot)) AS current_label,
  make_timestamp(epoch_us(max(labeled_at))) AS last_labeled_at
FROM client_labels GROUP BY ip HAVING min(is_bot) = 0 AND max(is_bot) = 1
"""
