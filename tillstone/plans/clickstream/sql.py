"""DuckDB reference queries for the clickstream jobs with their default parameters."""

# The five XXH64 prime constants.
_PRIMES = (
    11400714785074694791,
    14029467366897019727,
    1609587929392839161,
    9650029242287828579,
    2870177450012600261,
)
_UINT64_MODULUS = f"{2**64}::UHUGEINT"


def _with_hash(table: str) -> str:
    """Return a subquery adding `h`, the unsigned XXH64 (seed 0) of the 8-byte `user_id`, and its shard assignments."""
    p1, p2, p3, p4, p5 = (f"{prime}::UHUGEINT" for prime in _PRIMES)
    steps = (
        f"h * {p2}",
        "(h << 31) | (h >> 33)",
        f"xor(h * {p1}, {p5} + 8)",
        "(h << 27) | (h >> 37)",
        f"h * {p1} + {p4}",
        f"xor(h, h >> 33) * {p2}",
        f"xor(h, h >> 29) * {p3}",
        "xor(h, h >> 32)",
    )
    sql = f"(SELECT *, (user_id + {2**64}::HUGEINT)::UHUGEINT % {_UINT64_MODULUS} AS h FROM {table})"
    for step in steps:
        sql = f"(SELECT * REPLACE (({step}) % {_UINT64_MODULUS} AS h) FROM {sql})"
    return f"(SELECT *, (h % 2)::INT + 1 AS shard, (h % 3)::INT + 1 AS new_shard FROM {sql})"


SHARDED_EVENTS = _with_hash("clickstream")
_SHARDED_USERS = _with_hash(
    "(SELECT customer_id AS user_id, segment FROM shop_customers)"
)

TOP_USERS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS rank_no, user_id, count(*) AS event_count
FROM clickstream GROUP BY user_id QUALIFY rank_no <= 10"""

TOP_PAGES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, page_url)::INT AS rank_no, page_url, count(*) AS visits
FROM clickstream GROUP BY page_url QUALIFY rank_no <= 10"""

SEGMENT_ACTIVITY = """
SELECT row_number() OVER (ORDER BY count(*) DESC, segment, event_type)::INT AS rank_no, segment, event_type,
       count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM clickstream JOIN shop_customers ON user_id = customer_id AND segment IS NOT NULL
GROUP BY segment, event_type QUALIFY rank_no <= 20"""

VIP_EVENTS = """
SELECT count(*) AS vip_events FROM clickstream
WHERE user_id IN (SELECT customer_id FROM shop_customers WHERE segment = 'vip')"""

USER_ACTIVITY = """
SELECT user_id, customer_name AS name, segment, count(*) AS event_count, count(DISTINCT event_date) AS active_days,
       max(event_date) AS last_day
FROM clickstream JOIN shop_customers ON user_id = customer_id AND segment IS NOT NULL GROUP BY ALL"""

SHARD_TOTALS = f"""
SELECT s::INT AS shard, count(user_id) AS row_count, count(DISTINCT user_id) AS user_count,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM range(3) shards(s) LEFT JOIN {SHARDED_EVENTS} e ON s IN (0, e.shard) GROUP BY s"""

USERS_PER_SHARD = f"""
SELECT shard, segment, count(*) AS user_count, min(user_id) AS first_user_id, max(user_id) AS last_user_id
FROM {_SHARDED_USERS} WHERE segment IS NOT NULL GROUP BY ALL"""

TOP_USER_PLACEMENT = f"""
SELECT user_id, 1 AS shard_count, [shard] AS shards, count(*) AS row_count
FROM {SHARDED_EVENTS} GROUP BY user_id, shard ORDER BY row_count DESC, user_id LIMIT 10"""

VIP_ACTIVITY_PER_SHARD = f"""
SELECT s::INT AS shard, count(DISTINCT u.user_id) AS vip_users, count(DISTINCT e.user_id) AS active_vip_users,
       count(e.user_id) AS vip_events
FROM range(1, 3) shards(s) LEFT JOIN {_SHARDED_USERS} u ON s = u.shard AND segment = 'vip'
LEFT JOIN clickstream e ON e.user_id = u.user_id GROUP BY s"""

ROWS_TO_MOVE = f"""
SELECT date_trunc('month', event_date)::DATE AS event_month, shard AS old_shard, new_shard,
       count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM {SHARDED_EVENTS} WHERE shard != new_shard GROUP BY ALL"""

RESHARD_RECONCILIATION = " UNION ALL ".join(
    f"""SELECT {s} AS shard, count(*) FILTER (shard = {s}) AS rows_before,
               count(*) FILTER (shard != {s} AND new_shard = {s}) AS rows_in,
               count(*) FILTER (shard = {s} AND new_shard != {s}) AS rows_out,
               count(*) FILTER (new_shard = {s}) AS rows_after,
               count(DISTINCT user_id) FILTER (new_shard = {s}) AS users_after,
               coalesce(sum(duration_ms) FILTER (new_shard = {s}), 0)::BIGINT AS duration_after
        FROM {SHARDED_EVENTS}""" for s in (1, 2, 3)
)

SPLIT_USERS = f"""
SELECT user_id, list_sort(list(DISTINCT place)) AS shards, count(*) AS row_count,
       count(*) FILTER (place != new_shard) AS misplaced_rows
FROM (SELECT *, if(event_time < TIMESTAMP '2026-05-01', shard, new_shard) AS place FROM {SHARDED_EVENTS})
GROUP BY user_id HAVING len(shards) > 1"""

SESSIONS = """
WITH stages AS (
    SELECT v.user_id, v.session_id, max(1 + (c.user_id IS NOT NULL)::INT + (o.user_id IS NOT NULL)::INT) AS stage
    FROM clickstream v
    LEFT JOIN clickstream c ON c.user_id = v.user_id AND c.session_id = v.session_id
        AND c.event_type = 'add_to_cart' AND c.event_time >= v.event_time
    LEFT JOIN clickstream o ON o.user_id = c.user_id AND o.session_id = c.session_id
        AND o.event_type = 'checkout' AND o.event_time >= c.event_time
    WHERE v.event_type = 'product_view' GROUP BY ALL)
SELECT user_id, session_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
       sum(duration_ms)::BIGINT AS duration_total, first(page_url ORDER BY event_time, page_url) AS entry_page,
       first(page_url ORDER BY event_time DESC, page_url) AS exit_page, coalesce(max(stage), 0) AS funnel_stage
FROM clickstream LEFT JOIN stages USING (user_id, session_id) WHERE session_id != '' GROUP BY user_id, session_id"""
