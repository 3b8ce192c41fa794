"""Reference SQL (DuckDB dialect) for the daily rollup: one aggregate over each line's first delivery."""

from quarry.plans.access_log_sql import PARSED_REQUESTS_SQL

DAILY_ROLLUP_SQL = "WITH requests AS (" + PARSED_REQUESTS_SQL + """)
SELECT CAST(timestamp AS DATE) AS event_day, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS total_bytes,
  count(DISTINCT ip)::BIGINT AS distinct_clients, count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS server_errors,
  min(delivery) AS first_loaded, max(delivery) AS last_loaded, count(DISTINCT delivery)::BIGINT AS loads
FROM (
  SELECT *, CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS delivery FROM requests
  QUALIFY row_number() OVER (PARTITION BY log_file, line_no ORDER BY arrived_at) = 1
)
GROUP BY event_day
"""
