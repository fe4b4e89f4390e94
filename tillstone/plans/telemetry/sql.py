"""DuckDB SQL equivalents of the telemetry jobs with their default parameters."""

_FINITE_SAMPLES = "(FROM host_metrics WHERE isfinite(metric_value))"

SAMPLES_PER_HOST = (
    "SELECT host, count(*) AS sample_count FROM host_metrics GROUP BY host"
)

EXACT_SUMMARY = f"""
SELECT metric_name, count(*) AS sample_count, avg(metric_value) AS avg_value,
       quantile_cont(metric_value, 0.99) AS p99_value
FROM {_FINITE_SAMPLES} GROUP BY metric_name"""

LAST_HOUR_SUMMARY = f"""
SELECT metric_name, count(*) AS sample_count, max(sampled_at) AS last_sampled_at,
       round_even(avg(metric_value), 2) AS avg_value
FROM {_FINITE_SAMPLES} WHERE sampled_at >= TIMESTAMP '2026-06-01 11:00:00' GROUP BY metric_name"""


def _samples_at_steps(metrics: str, num_steps: int) -> str:
    """Build a subquery that explodes each sample over the next `num_steps` 10s steps. `t` is in epoch microseconds."""
    return f"""(
        SELECT *, (t + 9999999) // 10000000 * 10000000 + unnest(range({num_steps})) * 10000000 AS step
        FROM (SELECT host, metric_name, label_set, epoch_us(sampled_at) AS t, max(metric_value) AS v
              FROM {_FINITE_SAMPLES} WHERE metric_name IN ({metrics}) GROUP BY ALL))"""


GAUGE_SUMS = f"""
SELECT host, metric_name, make_timestamp(step) AS step_time, sum(v) AS gauge_sum, count(*) AS series_count
FROM (SELECT host, metric_name, label_set, step, arg_max(v, t) AS v
      FROM {_samples_at_steps("'stored_rows', 'memory_bytes', 'replica_fetches', 'replica_sends'", 30)} GROUP BY ALL)
GROUP BY ALL"""

COUNTER_RATES = f"""
WITH samples AS (
    SELECT *, lag(v) OVER (PARTITION BY host, label_set, step ORDER BY t) AS previous
    FROM {_samples_at_steps("'queries_total'", 6)}),
windows AS (
    SELECT host, step, sum(if(v < previous, v, v - previous)) AS increase, arg_min(v, t) AS first_value,
           max(t) - min(t) AS span, span / (count(*) - 1) AS mean, min(t) - step + 60000000 AS head,
           step - max(t) AS tail
    FROM samples GROUP BY host, label_set, step HAVING count(*) > 1),
gaps AS (
    SELECT *, if(10 * head < 11 * mean, head, mean / 2) AS start_gap,
           if(10 * tail < 11 * mean, tail, mean / 2) AS end_gap,
           if(increase > 0 AND first_value >= 0, least(start_gap, span * first_value / increase),
           start_gap) AS capped_gap
    FROM windows)
SELECT host, make_timestamp(step) AS step_time, sum(increase * (span + capped_gap + end_gap) / span / 60) AS rate_sum,
       count(*) AS series_count
FROM gaps GROUP BY ALL"""
