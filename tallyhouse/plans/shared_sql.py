"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

NOW = "TIMESTAMP '2025-04-30 12:00:00'"

MONTH = "CAST(date_trunc('month', event_month) AS DATE)"

LIVE_EVENTS_CTE = f"live AS (SELECT * REPLACE ({MONTH} AS event_month) FROM member_events WHERE deleted_at IS NULL)"

STANDARD_COUNTERS = """
    count(event_id) AS all_count, count(DISTINCT event_id) AS event_id,
    count(DISTINCT client_id) AS client_id, count(DISTINCT event_type) AS event_type"""

COUNTER_COLUMNS = "all_count, event_id, client_id, event_type, member_id"

VERSIONS_CTE = "versions AS (SELECT DISTINCT * FROM counter_history)"

PAIRS_CTE = f"""{VERSIONS_CTE},
pairs AS (
    SELECT p.snapshot_name, p.row_id, p.valid_from AS previous_from, c.valid_from AS current_from, p, c
    FROM (
        SELECT * FROM versions QUALIFY valid_to = max(valid_to) OVER (PARTITION BY snapshot_name, row_id)
    ) p
    LEFT JOIN versions c ON c.snapshot_name = p.snapshot_name AND c.row_id = p.row_id AND c.valid_to IS NULL
)"""

MESSAGES_CTE = """
messages AS (
    SELECT message_id, publish_time, payload, count(*) AS deliveries,
           attributes['event-type'] AS event_type, attributes['table-name'] AS table_name,
           try(decode(payload)) AS body, coalesce(json_valid(try(decode(payload))), false) AS readable
    FROM refresh_messages GROUP BY ALL
),
requests AS (SELECT * FROM messages WHERE readable AND event_type = 'transform' AND table_name <> '')"""

NODES_CTE = """
nodes AS (
    SELECT *, resource_type = 'model' AS is_model, resource_type IN ('model', 'seed', 'snapshot') AS is_built,
           coalesce(nullif(alias_name, ''), node_name) AS stored_name,
           CASE WHEN min_period_hours > 0 AND NOT isnan(min_period_hours) THEN min_period_hours END AS minimum,
           coalesce(list_contains(tags, 'updated_only_manually'), false) AS manual,
           NOT manual AND NOT coalesce(list_contains(tags, 'not_updated_by_pubsub'), false) AS on_demand
    FROM manifest_nodes
),
edges AS (
    SELECT DISTINCT child, parent
    FROM (SELECT unique_id AS child, unnest(depends_on) AS parent FROM manifest_nodes)
    WHERE parent IN (SELECT unique_id FROM manifest_nodes)
)"""

RUNS_CTE = """
runs AS (SELECT *, string_split(regexp_replace(task_id, '_run$', ''), '.')[-1] AS model_name FROM task_runs),
successes AS (SELECT * FROM runs WHERE state = 'success' AND start_date IS NOT NULL)"""


def hours_between_sql(start: str, end: str) -> str:
    """Return SQL for the fractional hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3600000000)"


def relative_change_sql(previous: str, current: str) -> str:
    """Return SQL for the absolute relative change, defaulting to 1 when it is undefined."""
    return f"coalesce(abs({current} / nullif({previous}, 0) - 1), 1)"


def is_present_at_sql(as_of: str) -> str:
    """Return a SQL predicate for ``member_events`` rows that were loaded and not deleted at ``as_of``."""
    return f"(loaded_at <= {as_of} AND (deleted_at IS NULL OR deleted_at > {as_of}))"


def next_scheduled_time(timestamp: str) -> str:
    """Return SQL for the first hourly run time (HH:10) at or after ``timestamp``."""
    return f"(date_trunc('hour', {timestamp} - INTERVAL 600000001 MICROSECOND) + INTERVAL 70 MINUTE)"
