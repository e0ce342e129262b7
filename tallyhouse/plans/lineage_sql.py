"""DuckDB SQL equivalents of the plans in ``plans.lineage``."""

from tallyhouse.plans.shared_sql import NODES_CTE, RUNS_CTE


def _upstream_cte(traversal_condition: str = "true") -> str:
    """Build the ``upstream`` CTE of node-ancestor pairs, recursing only through nodes matching the condition."""
    return f"""
walked(node, ancestor, distance) USING KEY (node, ancestor) AS (
    SELECT child, parent, 1 FROM edges
    UNION ALL
    SELECT DISTINCT w.node, parent, w.distance + 1
    FROM walked w JOIN edges ON child = w.ancestor JOIN nodes ON unique_id = child AND {traversal_condition}
    ANTI JOIN recurring.walked seen ON seen.node = w.node AND seen.ancestor = parent
),
upstream AS (SELECT * FROM walked WHERE node <> ancestor)"""


ALL_ANCESTORS = f"""
WITH RECURSIVE {NODES_CTE}, {_upstream_cte()}
SELECT node AS unique_id, ancestor AS ancestor_id, distance, resource_type AS ancestor_type
FROM upstream JOIN nodes ON nodes.unique_id = ancestor"""

REPORTING_BUILD = f"""
WITH RECURSIVE {NODES_CTE}, {_upstream_cte()},
targets AS (SELECT unique_id FROM nodes WHERE is_model AND list_contains(tags, 'reporting')),
kept AS (
    SELECT unique_id, min(distance) AS distance
    FROM (
        SELECT unique_id, 0 AS distance FROM targets
        UNION ALL SELECT ancestor, distance FROM upstream WHERE node IN (FROM targets)
    )
    JOIN nodes USING (unique_id) WHERE is_built GROUP BY unique_id
)
SELECT unique_id, if(distance = 0, 'target', 'ancestor') AS role, distance FROM kept
UNION
SELECT child, 'test', NULL FROM edges JOIN nodes ON unique_id = child
WHERE resource_type = 'test' AND parent IN (SELECT unique_id FROM kept)"""

BUILD_WAVES = f"""
WITH RECURSIVE {NODES_CTE}, {RUNS_CTE}, {_upstream_cte()},
timed AS (
    SELECT unique_id, greatest(0, (
        SELECT max((epoch_us(end_date) - epoch_us(start_date)) // 1000000) FROM successes
        WHERE is_model AND task_id = node_name || '_run'
    )) AS own_seconds
    FROM nodes
),
blocked AS (SELECT node FROM walked WHERE ancestor IN (SELECT node FROM walked WHERE node = ancestor)),
paths(id, steps, seconds) AS (
    SELECT unique_id, 0, own_seconds FROM timed WHERE unique_id NOT IN (SELECT child FROM edges)
    UNION
    SELECT child, steps + 1, seconds + own_seconds
    FROM paths JOIN edges ON parent = id JOIN timed ON unique_id = child WHERE child NOT IN (FROM blocked)
),
longest AS (SELECT id, max(steps) AS wave, max(seconds) AS finish_seconds FROM paths GROUP BY id)
SELECT unique_id, wave, own_seconds, finish_seconds, (
    SELECT first(parent ORDER BY p.finish_seconds DESC, parent)
    FROM edges JOIN longest p ON p.id = parent WHERE child = own.id
) AS slowest_parent
FROM timed LEFT JOIN longest own ON own.id = unique_id"""

FAILURE_IMPACT = f"""
WITH RECURSIVE {NODES_CTE}, {RUNS_CTE}, {_upstream_cte()},
broken AS (
    SELECT unique_id FROM nodes JOIN runs f ON f.model_name = node_name
    WHERE is_model AND f.state = 'failed' AND f.start_date IS NOT NULL
      AND NOT EXISTS (FROM successes s WHERE s.model_name = node_name AND s.start_date >= f.start_date)
)
SELECT node AS unique_id, count(*) AS broken_ancestors, min(distance) AS distance,
       first(ancestor ORDER BY distance, ancestor) AS nearest_broken
FROM upstream WHERE ancestor IN (FROM broken) GROUP BY node"""

STALE_TABLES = f"""
WITH RECURSIVE {NODES_CTE}, {RUNS_CTE},
{_upstream_cte("is_model AND coalesce(materialized, '') NOT IN ('table', 'incremental')")},
stored AS (
    SELECT unique_id, (SELECT max(start_date) FROM successes WHERE model_name = node_name) AS last_success
    FROM nodes WHERE is_model AND materialized IN ('table', 'incremental')
)
SELECT m.unique_id, m.last_success, count(*) AS newer_inputs, max(i.last_success) AS newest_input_success
FROM upstream JOIN stored m ON m.unique_id = node JOIN stored i ON i.unique_id = ancestor
WHERE i.last_success > coalesce(m.last_success, TIMESTAMP '-infinity')
GROUP BY ALL"""
