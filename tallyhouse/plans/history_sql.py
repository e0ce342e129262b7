"""DuckDB SQL equivalents of the plans in ``plans.history``."""

from tallyhouse.plans.shared_sql import (
    COUNTER_COLUMNS,
    PAIRS_CTE,
    VERSIONS_CTE,
    is_present_at_sql,
)

_EARLIER_VERSIONS = """
    FROM versions e WHERE e.snapshot_name = v.snapshot_name AND e.row_id = v.row_id AND e.valid_from < v.valid_from"""

MERGED_RUNS = f"""
WITH {VERSIONS_CTE},
pending AS (
    SELECT DISTINCT * FROM counter_batches b
    WHERE NOT EXISTS (FROM versions v WHERE v.snapshot_name = b.snapshot_name AND v.valid_from >= b.updated_at)
)
SELECT snapshot_name, row_id, valid_from,
       coalesce(valid_to, (
           SELECT min(updated_at) FROM pending p
           WHERE p.snapshot_name = v.snapshot_name AND p.updated_at > v.valid_from
       )) AS valid_to,
       label, event_month, {COUNTER_COLUMNS}
FROM (FROM versions UNION ALL BY NAME SELECT *, updated_at AS valid_from FROM pending) v"""

SOURCE_ROW_VERSIONS = """
WITH loads AS (
    SELECT event_id, loaded_at, max(amount_cents) AS amount_cents,
           CASE WHEN count(deleted_at) = count(*) THEN max(deleted_at) END AS gone,
           lead(loaded_at) OVER by_key AS replaced, row_number() OVER by_key AS version_no
    FROM member_events GROUP BY event_id, loaded_at
    WINDOW by_key AS (PARTITION BY event_id ORDER BY loaded_at)
)
SELECT event_id, loaded_at AS valid_from,
       if(least(gone, replaced) < loaded_at, loaded_at, least(gone, replaced)) AS valid_to,
       CAST(version_no AS INTEGER) AS version_no, amount_cents,
       CASE WHEN gone < replaced OR gone IS NOT NULL AND replaced IS NULL THEN 'delete'
            WHEN replaced IS NOT NULL THEN 'update' END AS closed_by
FROM loads"""

_EVENT_STATE = """
SELECT event_id, max(loaded_at) AS valid_from,
       first(amount_cents ORDER BY loaded_at DESC, amount_cents DESC NULLS LAST) AS amount_cents
FROM member_events"""

CHANGED_EVENTS = f"""
WITH january AS ({_EVENT_STATE} WHERE {is_present_at_sql("TIMESTAMP '2025-01-01'")} GROUP BY event_id),
april AS ({_EVENT_STATE} WHERE {is_present_at_sql("TIMESTAMP '2025-04-30'")} GROUP BY event_id)
SELECT event_id, j.valid_from,
       CASE WHEN a.valid_from IS NULL THEN TIMESTAMP '2025-04-30'
            WHEN a.valid_from > j.valid_from THEN a.valid_from END AS valid_to,
       j.amount_cents
FROM january j LEFT JOIN april a USING (event_id)
UNION ALL
SELECT event_id, a.valid_from, NULL, a.amount_cents
FROM april a LEFT JOIN january j USING (event_id) WHERE j.valid_from IS NULL OR a.valid_from > j.valid_from"""

PRUNED = """
SELECT snapshot_name, row_id, valid_from, valid_to, label, all_count
FROM counter_history WHERE valid_to IS NULL OR valid_to >= DATE '2025-02-28'"""

LATEST_PAIRS = f"""
WITH {PAIRS_CTE}
SELECT snapshot_name, row_id, previous_from, current_from, p.valid_to AS previous_to, p.label, p.event_month,
       p.all_count AS previous_all_count, c.all_count AS current_all_count, c.all_count - p.all_count AS change
FROM pairs"""

POINTS_IN_TIME = f"""
WITH {VERSIONS_CTE},
moments AS (
    SELECT CAST(unnest(['2025-03-01', '2025-03-15', '2025-04-01', '2025-04-15', '2025-04-30 12:00:00'])
                AS TIMESTAMP) AS as_of
)
SELECT as_of, snapshot_name, row_id, valid_from, label, event_month, {COUNTER_COLUMNS}
FROM moments JOIN versions ON valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY as_of, snapshot_name, row_id)"""

DAMAGED_COHORTS = f"""
WITH versions AS (SELECT *, count(*) AS copies FROM counter_history GROUP BY ALL)
FROM (
    SELECT snapshot_name, row_id, count(*) AS versions, CAST(sum(copies - 1) AS BIGINT) AS extra_copies,
           count(*) FILTER (valid_to IS NULL) AS open_versions,
           count(*) FILTER (valid_to <= valid_from) AS backward, count(*) FILTER (clashes) AS overlapping
    FROM (
        SELECT *, EXISTS ({_EARLIER_VERSIONS} AND (e.valid_to IS NULL OR e.valid_to > v.valid_from)) AS clashes
        FROM versions v
    )
    GROUP BY snapshot_name, row_id
)
WHERE open_versions > 1 OR extra_copies + backward + overlapping > 0"""

COHORT_LIFECYCLES = f"""
WITH {VERSIONS_CTE}
SELECT snapshot_name, row_id,
       CASE count(valid_to) WHEN count(*) THEN 'vanished' WHEN 0 THEN 'new' ELSE 'active' END AS status,
       count(*) AS versions, min(valid_from) AS first_seen, max(valid_from) AS last_seen,
       CASE WHEN count(valid_to) = count(*) THEN max(valid_to) END AS vanished_at,
       count(*) FILTER (starts_afresh) - 1 AS comebacks, arg_max(all_count, valid_from) AS last_all_count
FROM (
    SELECT *, NOT EXISTS (
        {_EARLIER_VERSIONS} AND (e.valid_to IS NULL OR e.valid_to >= v.valid_from)
    ) AS starts_afresh
    FROM versions v
)
GROUP BY snapshot_name, row_id"""

COMPACTED = f"""
WITH {VERSIONS_CTE},
marked AS (
    SELECT *, lag(row(valid_to, {COUNTER_COLUMNS})) OVER (PARTITION BY snapshot_name, row_id ORDER BY valid_from)
              IS DISTINCT FROM row(valid_from, {COUNTER_COLUMNS}) AS breaks
    FROM versions
),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY snapshot_name, row_id ORDER BY valid_from) AS stretch
    FROM marked
)
SELECT snapshot_name, row_id, min(valid_from) AS valid_from, last(valid_to ORDER BY valid_from) AS valid_to,
       count(*) AS versions, {COUNTER_COLUMNS}
FROM numbered GROUP BY snapshot_name, row_id, stretch, {COUNTER_COLUMNS}"""

RECONCILED_LEVELS = f"""
WITH {VERSIONS_CTE}
SELECT snapshot_name, valid_from, total_count, months, month_sum, total_count - month_sum AS diff,
       CASE WHEN total_count IS NULL THEN 'no_total' WHEN total_count <> month_sum THEN 'rows_differ'
            WHEN clients < most_clients OR clients > all_clients THEN 'distinct_impossible' ELSE 'ok' END AS status
FROM (
    SELECT snapshot_name, valid_from, max(all_count) FILTER (label = 'total') AS total_count,
           count(*) FILTER (label = 'month') AS months,
           CAST(coalesce(sum(all_count) FILTER (label = 'month'), 0) AS BIGINT) AS month_sum,
           max(client_id) FILTER (label = 'total') AS clients,
           max(client_id) FILTER (label = 'month') AS most_clients,
           sum(client_id) FILTER (label = 'month') AS all_clients
    FROM versions GROUP BY snapshot_name, valid_from
)"""
