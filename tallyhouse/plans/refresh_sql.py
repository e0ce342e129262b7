"""DuckDB SQL equivalents of the plans in ``plans.refresh``."""

from tallyhouse.plans.shared_sql import (
    MESSAGES_CTE,
    NODES_CTE,
    NOW,
    RUNS_CTE,
    hours_between_sql,
    next_scheduled_time,
)

_GATES_CTE = """
gates AS (
    SELECT tick, f.execution_date AS latest_execution_date,
           if(f.execution_date IS NULL OR f.end_date <= tick, 'open', 'shut') AS gate
    FROM (SELECT DISTINCT start_date AS tick FROM dag_runs WHERE dag_id = 'pubsub_dag' AND start_date IS NOT NULL)
    LEFT JOIN dag_runs f ON f.dag_id = 'full_update_dag' AND f.queued_at <= tick
    QUALIFY row_number() OVER (PARTITION BY tick ORDER BY f.execution_date DESC) = 1
)"""

_LAST_HOURLY_SUCCESS = """(
    SELECT max(start_date) FROM successes WHERE task_id = 'run_models.' || node_name || '_run' AND start_date < tick
)"""

DAILY_REFRESH = f"""
WITH RECURSIVE {NODES_CTE}, {RUNS_CTE},
built AS (
    SELECT *, coalesce({hours_between_sql("last_success", NOW)} < minimum, false) AS recent
    FROM (
        SELECT *, (
            SELECT max(start_date) FROM successes WHERE is_model AND task_id = node_name || '_run'
        ) AS last_success
        FROM nodes WHERE is_built
    )
),
links AS (SELECT * FROM edges WHERE parent IN (SELECT unique_id FROM built WHERE NOT manual)),
running(id) AS (
    SELECT unique_id FROM built WHERE NOT manual AND NOT recent AND unique_id NOT IN (SELECT child FROM links)
    UNION
    SELECT child FROM running JOIN links ON parent = id JOIN built ON unique_id = child
    WHERE NOT manual AND NOT recent
),
decided AS (
    SELECT *, CASE
        WHEN manual THEN 'excluded'
        WHEN unique_id IN (SELECT child FROM links EXCEPT SELECT child FROM links JOIN running ON parent = id)
            THEN 'upstream_skipped'
        WHEN recent THEN 'throttled' ELSE 'run' END AS decision
    FROM built
)
SELECT unique_id, decision, last_success, coalesce(decision = 'run' AND materialized = 'table', false) AS announced
FROM decided"""

HOURLY_REFRESH = f"""
WITH {NODES_CTE}, {RUNS_CTE}, {MESSAGES_CTE}, {_GATES_CTE},
asked AS (
    SELECT tick, table_name, count(*) AS requests
    FROM (SELECT *, (SELECT min(tick) FROM gates WHERE gate = 'open' AND tick >= publish_time) AS tick FROM requests)
    WHERE tick IS NOT NULL GROUP BY ALL
)
SELECT tick, unique_id, requests, last_success,
       if({hours_between_sql("last_success", "tick")} < minimum, 'throttled', 'run') AS decision,
       coalesce(decision = 'run' AND materialized = 'table', false) AS announced
FROM (
    SELECT *, {_LAST_HOURLY_SUCCESS} AS last_success
    FROM asked JOIN nodes ON node_name = table_name AND is_model AND on_demand
)"""

HOURLY_CASCADE = f"""
WITH RECURSIVE {NODES_CTE}, {RUNS_CTE}, {MESSAGES_CTE},
asked AS (SELECT DISTINCT {next_scheduled_time("publish_time")} AS tick, table_name FROM requests),
states AS MATERIALIZED (
    SELECT tick, unique_id, node_name, is_model,
           if(is_model AND {hours_between_sql(_LAST_HOURLY_SUCCESS, "tick")} < minimum, 'throttled', 'run') AS decision
    FROM (SELECT *, unnest((SELECT list(DISTINCT tick) FROM asked)) AS tick FROM nodes WHERE is_built AND on_demand)
),
reached(tick, unique_id, distance, decision) USING KEY (tick, unique_id) AS (
    SELECT s.tick, unique_id, 0, decision
    FROM asked JOIN states s ON s.tick = asked.tick AND node_name = table_name AND is_model
    UNION ALL
    SELECT DISTINCT s.tick, s.unique_id, r.distance + 1, s.decision
    FROM reached r
    JOIN edges ON parent = r.unique_id AND r.decision = 'run'
    JOIN states s ON s.tick = r.tick AND s.unique_id = child
    ANTI JOIN recurring.reached seen ON seen.tick = s.tick AND seen.unique_id = s.unique_id
)
FROM reached"""

DECODED_MESSAGES = f"""
WITH {MESSAGES_CTE},
members AS (
    SELECT message_id, last(CASE WHEN member.type = 'VARCHAR' THEN member.value ->> '$' END ORDER BY member.id) AS name
    FROM messages, json_each(if(readable, body, '{{}}')) member
    WHERE member.key = 'table_name' GROUP BY message_id
)
SELECT message_id, publish_time, deliveries, event_type, table_name,
       CASE WHEN body IS NULL THEN 'bad_encoding' WHEN readable THEN 'ok' ELSE 'bad_json' END AS status,
       name AS payload_table, octet_length(payload) AS payload_bytes
FROM messages LEFT JOIN members USING (message_id)"""

ROUTING_OUTCOMES = f"""
WITH {NODES_CTE}, {MESSAGES_CTE}
SELECT publish_day, outcome, table_name, count(*) AS messages
FROM (
    SELECT CAST(publish_time AS DATE) AS publish_day, table_name, CASE
        WHEN NOT readable THEN 'bad_payload'
        WHEN event_type IS DISTINCT FROM 'transform' THEN 'other_event'
        WHEN table_name IS NULL OR table_name = '' THEN 'no_table'
        WHEN table_name NOT IN (SELECT node_name FROM nodes WHERE is_model) THEN 'unknown_table'
        WHEN table_name NOT IN (SELECT node_name FROM nodes WHERE is_model AND on_demand) THEN 'excluded'
        ELSE 'accepted' END AS outcome
    FROM messages
)
GROUP BY ALL"""

MESSAGE_PULLS = f"""
WITH {MESSAGES_CTE}
SELECT (place - 1) // 1000 + 1 AS pull_no, count(*) AS messages,
       arg_min(message_id, place) AS first_message_id, arg_max(message_id, place) AS last_message_id,
       min(m.publish_time) AS first_published, max(m.publish_time) AS last_published,
       count(r.table_name) AS requests, count(DISTINCT r.table_name) AS requested_tables
FROM (SELECT *, row_number() OVER (ORDER BY publish_time, message_id) AS place FROM messages) m
LEFT JOIN requests r USING (message_id)
GROUP BY 1"""

LAST_RUNS = f"""
WITH {RUNS_CTE},
latest AS (
    SELECT model_name, start_date AS latest_start, state AS latest_state, dag_id AS latest_dag
    FROM runs WHERE start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY start_date DESC, dag_id, run_id, task_id) = 1
)
FROM (
    SELECT model_name, count(*) AS runs, count(*) FILTER (state = 'success') AS successes,
           max(start_date) FILTER (state = 'success') AS last_success
    FROM runs GROUP BY model_name
)
LEFT JOIN latest USING (model_name)"""

THROTTLE_NOW = f"""
WITH {NODES_CTE}, {RUNS_CTE}
SELECT unique_id, last_success, {hours_between_sql("last_success", NOW)} AS elapsed_hours,
       CASE WHEN minimum IS NULL THEN 'no_minimum' WHEN last_success IS NULL THEN 'never_succeeded'
            WHEN elapsed_hours < minimum THEN 'too_recent' ELSE 'due' END AS reason,
       if(reason = 'too_recent', 'skip', 'run') AS decision
FROM (SELECT *, (SELECT max(start_date) FROM successes WHERE model_name = node_name) AS last_success FROM nodes)
WHERE is_model"""

GATE_BY_TICK = f"""
WITH {_GATES_CTE},
periods AS (
    SELECT *, (SELECT max(tick) FROM gates o WHERE o.gate = 'open' AND o.tick < g.tick) AS since FROM gates g
)
SELECT tick, latest_execution_date, gate, count(DISTINCT message_id) AS waiting
FROM periods
LEFT JOIN refresh_messages ON publish_time <= tick AND publish_time > coalesce(since, TIMESTAMP '-infinity')
GROUP BY ALL"""

REQUEST_LATENCY = f"""
WITH {RUNS_CTE}, {MESSAGES_CTE}
SELECT table_name, count(*) AS requests, count(wait) AS served, avg(wait) AS mean_wait_seconds,
       max(wait) AS max_wait_seconds, min(publish_time) FILTER (wait IS NULL) AS oldest_unserved
FROM (
    SELECT table_name, publish_time, (epoch_us(start_date) - epoch_us(publish_time)) / 1000000 AS wait
    FROM requests ASOF LEFT JOIN successes ON model_name = table_name AND start_date >= publish_time
)
GROUP BY table_name"""

THROTTLE_BREACHES = f"""
WITH {NODES_CTE}, {RUNS_CTE}
SELECT unique_id, started_at, lag(started_at) OVER (PARTITION BY unique_id ORDER BY started_at) AS previous_start,
       {hours_between_sql("previous_start", "started_at")} AS gap_hours
FROM nodes JOIN (SELECT DISTINCT model_name, start_date AS started_at FROM successes) ON model_name = node_name
WHERE is_model QUALIFY gap_hours < minimum"""

FAILING_TASKS = """
WITH open_failures AS (
    SELECT *, max(start_date) FILTER (state = 'success') OVER (PARTITION BY dag_id, task_id) AS last_success
    FROM task_runs WHERE start_date IS NOT NULL
    QUALIFY state = 'failed' AND (last_success IS NULL OR start_date > last_success)
)
SELECT *, (
    SELECT max(execution_date) FROM dag_runs r WHERE r.dag_id = d.dag_id AND r.run_id = last_run_id
) AS execution_date
FROM (
    SELECT dag_id, task_id, count(*) AS failures, CAST(sum(try_number) AS BIGINT) AS tries,
           min(start_date) AS first_failed, max(start_date) AS last_failed, last_success,
           last(run_id ORDER BY start_date, run_id) AS last_run_id
    FROM open_failures GROUP BY dag_id, task_id, last_success
) d"""

FAILURE_NOTICES = f"""
SELECT dag_id, task_id, last_run_id,
       '[staging] Task ' || task_id || ' of ' || dag_id || ' failed in the run for '
       || coalesce(strftime(execution_date, '%Y-%m-%dT%H:%M:%S+00:00'), last_run_id) || '. Failures since '
       || strftime(first_failed, '%Y-%m-%dT%H:%M:%S+00:00') || ': ' || failures || '.' AS notice
FROM ({FAILING_TASKS})"""
