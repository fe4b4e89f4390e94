"""DuckDB reference SQL for the clickstream generator, whose output does not depend on hashing."""

SYNTHETIC_CLICKSTREAM = """
SELECT n AS row_no, DATE '2026-01-01' + (n // 86400)::INT AS event_date,
       TIMESTAMP '2026-01-01' + to_seconds(n) AS event_time,
       n % 100000 + 1 AS user_id, 'session_' || n // 20 AS session_id,
       ['page_view', 'search', 'product_view', 'add_to_cart', 'checkout', 'logout'][n % 6 + 1] AS event_type,
       '/page/' || n % 1000 AS page_url, 50 + n % 5000 AS duration_ms, 'user_' || user_id AS user_name,
       ['new', 'regular', 'vip', 'at_risk'][(user_id - 1) % 4 + 1] AS segment
FROM (SELECT row_number() OVER () - 1 AS n FROM clickstream)"""
