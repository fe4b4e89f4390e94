"""DuckDB batch queries that compute the expected output of the streams once they have caught up."""

from tillstone.plans.clickstream.sql import SHARDED_EVENTS

EVENTS_PER_SHARD_AND_DAY = f"""
SELECT shard, event_date, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       sum(duration_ms)::BIGINT AS duration_total
FROM {SHARDED_EVENTS} GROUP BY ALL"""

SLIDING_HOURS = """
SELECT metric_name, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS sample_count,
       max(sampled_at) AS last_sampled_at, avg(metric_value) AS avg_value
FROM (SELECT *, date_trunc('minute', sampled_at) - to_minutes(unnest(range(60))) AS window_start
      FROM host_metrics WHERE isfinite(metric_value))
GROUP BY metric_name, window_start"""
