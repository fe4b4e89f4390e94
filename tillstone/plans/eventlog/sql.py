"""DuckDB reference queries for the event log jobs with their default parameters."""

_COMPARISON_CTES = """
names AS (SELECT replica_name FROM replica_events WHERE replica_name != 'r1' UNION VALUES ('r2'), ('r3')),
compared AS (
    SELECT replica_name, event_time, event_type, user_id, payload, sum(is_source) AS wanted, sum(1 - is_source) AS held
    FROM (SELECT *, 0 AS is_source FROM replica_events WHERE replica_name != 'r1'
          UNION ALL
          SELECT * REPLACE (unnest((SELECT list(replica_name) FROM names)) AS replica_name), 1
          FROM replica_events WHERE replica_name = 'r1')
    GROUP BY ALL)"""

BATCH_BACKLOG = f"""WITH {_COMPARISON_CTES}
SELECT replica_name, if(payload LIKE 'batch=%', regexp_extract(payload, '^batch=([^;]*)', 1), 'unknown') AS batch_name,
       sum(wanted)::BIGINT AS source_rows, sum(held)::BIGINT AS copy_rows,
       sum(greatest(wanted - held, 0))::BIGINT AS missing_rows, sum(greatest(held - wanted, 0))::BIGINT AS extra_rows,
       CASE WHEN copy_rows = 0 THEN 'missing' WHEN extra_rows = 0 THEN 'behind' ELSE 'diverged' END AS batch_state
FROM compared GROUP BY replica_name, batch_name HAVING missing_rows + extra_rows > 0"""

REPAIRS = f"""WITH {_COMPARISON_CTES}
SELECT * EXCLUDE (wanted, held), if(held < wanted, 'add', 'remove') AS repair, abs(wanted - held)::BIGINT AS copies
FROM compared WHERE wanted != held"""
