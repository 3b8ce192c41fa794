"""Reference SQL (DuckDB dialect) for visits, probed paths and broken links, on plain
windows over all requests of a client and plain pairs of pages."""

from quarry.plans.access_log_sql import PARSED_REQUESTS_SQL

_WITH = "WITH requests AS (" + PARSED_REQUESTS_SQL + """),
paths AS (SELECT *, split_part(url, '?', 1) AS path FROM requests),
visits AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS visit
  FROM (
    SELECT *, CASE WHEN epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp)) <= 1800000000
                   THEN 0 ELSE 1 END AS starts
    FROM paths WHERE ip IS NOT NULL AND timestamp IS NOT NULL
  )
)
"""

VISIT_FUNNEL_SQL = _WITH + """,
product AS (
  SELECT ip, visit, min(timestamp) AS at FROM visits
  WHERE starts_with(path, '/product/') AND status BETWEEN 200 AND 399 GROUP BY ALL
),
cart AS (
  SELECT v.ip, v.visit, min(v.timestamp) AS at FROM visits v JOIN product p ON v.ip = p.ip AND v.visit = p.visit
  WHERE path = '/cart' AND status BETWEEN 200 AND 399 AND v.timestamp >= p.at GROUP BY ALL
),
checkout AS (
  SELECT v.ip, v.visit, min(v.timestamp) AS at FROM visits v JOIN cart c ON v.ip = c.ip AND v.visit = c.visit
  WHERE path = '/checkout' AND status BETWEEN 200 AND 399 AND v.timestamp >= c.at GROUP BY ALL
)
SELECT CAST(started AS DATE) AS day, count(*)::BIGINT AS visits, count(p.at)::BIGINT AS product_visits,
  count(c.at)::BIGINT AS cart_visits, count(o.at)::BIGINT AS checkout_visits, count(o.at) / count(*) AS conversion
FROM (SELECT ip, visit, min(timestamp) AS started FROM visits GROUP BY ALL) v
LEFT JOIN product p ON v.ip = p.ip AND v.visit = p.visit
LEFT JOIN cart c ON v.ip = c.ip AND v.visit = c.visit
LEFT JOIN checkout o ON v.ip = o.ip AND v.visit = o.visit
GROUP BY day
"""

RELATED_PAGES_SQL = _WITH + """,
reads AS (
  SELECT DISTINCT ip, visit, path AS page FROM visits
  WHERE status = 200 AND url IS NOT NULL AND NOT regexp_matches(regexp_extract(path, '[^/]*$'), '\\.[^.]+$')
    AND ip NOT IN (SELECT ip FROM visits WHERE regexp_matches(lower(user_agent), 'bot|spider|crawl'))
),
pages AS (SELECT page, count(*) AS n FROM reads GROUP BY page),
pairs AS (
  SELECT a.page, b.page AS related_page, count(*) AS together
  FROM reads a JOIN reads b ON a.ip = b.ip AND a.visit = b.visit AND a.page <> b.page
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT page, rank, related_page, together::BIGINT AS visits_together, similarity
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page) AS INTEGER) AS rank
  FROM (
    SELECT p.page, p.related_page, together, together / (a.n + b.n - together) AS similarity
    FROM pairs p JOIN pages a ON p.page = a.page JOIN pages b ON p.related_page = b.page
  )
) WHERE rank <= 5
"""

SCANNER_CLIENTS_SQL = _WITH + """,
asked AS (SELECT * FROM paths WHERE ip IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL),
missing AS (SELECT path FROM asked GROUP BY path HAVING bool_and(status IN (403, 404, 410)))
SELECT ip, count(DISTINCT m.path)::BIGINT AS missing_paths, count(m.path)::BIGINT AS missing_requests,
  count(*)::BIGINT AS requests, min(timestamp) FILTER (WHERE m.path IS NOT NULL) AS first_probe,
  max(timestamp) FILTER (WHERE m.path IS NOT NULL) AS last_probe
FROM asked a LEFT JOIN missing m ON a.path = m.path
GROUP BY ip HAVING count(DISTINCT m.path) >= 3
"""

BROKEN_LINKS_SQL = _WITH + """,
links AS (
  SELECT *, COALESCE(NULLIF(regexp_extract(after, '^[^/?#:]*([^?#]*)', 1), ''), '/') AS from_path
  FROM (SELECT *, CASE WHEN strpos(referer, '://') > 0 THEN substr(referer, strpos(referer, '://') + 3) END AS after
        FROM paths WHERE url IS NOT NULL)
  WHERE lower(regexp_extract(after, '^([^/?#:]*)', 1)) = 'shop.example.com'
),
pairs AS (
  SELECT from_path, path AS to_path, count(*) FILTER (WHERE status IN (404, 410))::BIGINT AS failures,
    count(*)::BIGINT AS transitions, count(DISTINCT ip) FILTER (WHERE status IN (404, 410))::BIGINT AS clients,
    max(timestamp) FILTER (WHERE status IN (404, 410)) AS last_failed
  FROM links GROUP BY ALL
)
SELECT *, CASE WHEN last_failed IS NOT NULL THEN EXISTS (
    SELECT 1 FROM paths s WHERE s.path = pairs.to_path AND s.status BETWEEN 200 AND 399 AND s.timestamp > pairs.last_failed
  ) END AS served_since
FROM pairs WHERE failures > 0
"""
