"""DuckDB SQL queries that reproduce the final results of ``plans.streams``."""

from tallyhouse.plans.shared_sql import (
    COUNTER_COLUMNS,
    LIVE_EVENTS_CTE,
    MESSAGES_CTE,
    NODES_CTE,
    RUNS_CTE,
    STANDARD_COUNTERS,
    relative_change_sql,
    hours_between_sql,
    next_scheduled_time,
)

_ACCEPTED_REQUESTS_CTE = f"""{NODES_CTE}, {MESSAGES_CTE},
accepted AS (FROM requests WHERE table_name IN (SELECT node_name FROM nodes WHERE is_model AND on_demand))"""

HOURLY_REQUESTS = f"""
WITH {_ACCEPTED_REQUESTS_CTE}
SELECT {next_scheduled_time("publish_time")} AS due_at, table_name, count(*) AS requests,
       min(publish_time) AS first_published, max(publish_time) AS last_published
FROM accepted GROUP BY 1, 2"""

THROTTLED_REQUESTS = f"""
WITH RECURSIVE {NODES_CTE}, {MESSAGES_CTE},
queue AS MATERIALIZED (
    SELECT unique_id, minimum, message_id, publish_time,
           row_number() OVER (PARTITION BY unique_id ORDER BY publish_time, message_id) AS place
    FROM requests JOIN nodes ON node_name = table_name AND is_model AND on_demand
),
clocks(unique_id, place, last_run_at) AS (
    SELECT unique_id, place, CAST(NULL AS TIMESTAMP) FROM queue WHERE place = 1
    UNION ALL
    SELECT unique_id, place + 1, if({hours_between_sql("last_run_at", "publish_time")} < minimum, last_run_at, publish_time)
    FROM clocks JOIN queue USING (unique_id, place)
)
SELECT unique_id, message_id, publish_time,
       if({hours_between_sql("last_run_at", "publish_time")} < minimum, 'throttled', 'run') AS decision, last_run_at
FROM clocks JOIN queue USING (unique_id, place)"""

PUBLISHED_EVENTS = f"""
WITH {NODES_CTE}, {RUNS_CTE}
SELECT task_id, dag_id, run_id, model_name AS table_name, 'staging' AS app_environment,
       strftime(end_date, '%Y-%m-%dT%H:%M:%S+00:00') AS sent_at,
       CAST(json_object('table_name', model_name) AS VARCHAR) AS body
FROM runs
WHERE state = 'success' AND end_date IS NOT NULL
  AND model_name IN (SELECT node_name FROM nodes WHERE is_model AND materialized = 'table')"""

OVERDUE_REQUESTS = f"""
WITH {_ACCEPTED_REQUESTS_CTE}, {RUNS_CTE}
FROM (SELECT message_id, table_name, publish_time, publish_time + INTERVAL 3 HOUR AS deadline FROM accepted)
WHERE NOT EXISTS (FROM successes WHERE model_name = table_name AND start_date BETWEEN publish_time AND deadline)"""

RUNNING_COUNTERS = f"""
WITH {LIVE_EVENTS_CTE}
SELECT if(grouping(event_month) = 1, 'total', 'month') AS label, event_month, {STANDARD_COUNTERS},
       max(loaded_at) AS last_loaded
FROM live GROUP BY GROUPING SETS ((event_month), ()) HAVING count(*) > 0"""

STREAMED_HISTORY = f"""
SELECT snapshot_name, row_id, updated_at AS valid_from, (
           SELECT min(updated_at) FROM counter_batches n
           WHERE n.snapshot_name = b.snapshot_name AND n.updated_at > b.updated_at
       ) AS valid_to,
       label, event_month, {COUNTER_COLUMNS}
FROM (SELECT DISTINCT * FROM counter_batches) b"""

DRIFT_ALERTS = f"""
WITH versions AS ({STREAMED_HISTORY})
SELECT p.snapshot_name, p.row_id, p.valid_to AS run_at, p.valid_from AS previous_at, p.label,
       p.all_count AS previous_count, c.all_count AS current_count
FROM versions p
LEFT JOIN versions c ON c.snapshot_name = p.snapshot_name AND c.row_id = p.row_id AND c.valid_from = p.valid_to
WHERE p.valid_to IS NOT NULL AND {relative_change_sql("p.all_count", "c.all_count")} >= if(p.label = 'total', 0.1, 0.15)"""
