"""DuckDB reference queries for ``plans.catalog``."""

from tallyhouse.plans.shared_sql import MONTH, NODES_CTE, relative_change_sql

_CLEANUP_CTES = f"""{NODES_CTE},
managed AS (SELECT catalog_name, schema_name, list(stored_name) AS names FROM nodes WHERE is_built GROUP BY ALL),
examined AS (
    SELECT *,
           list_contains(names, relation_name)
               OR listed_in = 'ROUTINES' AND list_contains(names, regexp_replace(relation_name, '^tf_', '')) AS kept,
           CASE listed_in || '/' || relation_type
               WHEN 'TABLES/BASE TABLE' THEN 'TABLE' WHEN 'TABLES/VIEW' THEN 'VIEW'
               WHEN 'TABLES/EXTERNAL' THEN 'EXTERNAL TABLE' WHEN 'ROUTINES/TABLE FUNCTION' THEN 'TABLE FUNCTION'
           END AS kind
    FROM catalog_entries LEFT JOIN managed USING (catalog_name, schema_name)
)"""

_VALUE_COLUMNS = (
    "amount_cents",
    "client_id",
    "event_date",
    "event_month",
    "event_type",
    "member_id",
)

_SIDES_CTE = f"""
sides AS (
    SELECT true AS is_origin, event_id, {", ".join(_VALUE_COLUMNS)} FROM legacy_events
    UNION ALL SELECT false, event_id, {", ".join(_VALUE_COLUMNS)} FROM member_events WHERE deleted_at IS NULL
)"""

_COHORT_GROUPING = f"""
FROM (SELECT * REPLACE ({MONTH} AS event_month) FROM sides) GROUP BY GROUPING SETS ((event_month), ())"""


def _sets_differ(column: str) -> str:
    distinct_values = f"list(DISTINCT {column} ORDER BY {column})"
    return f"({distinct_values} FILTER (is_origin) IS DISTINCT FROM {distinct_values} FILTER (NOT is_origin))"


ORPHAN_COMMANDS = f"""
WITH {_CLEANUP_CTES}
SELECT catalog_name, schema_name, relation_name, kind,
       printf('DROP %s `%s.%s.%s`;', kind, catalog_name, schema_name, relation_name) AS command
FROM examined WHERE NOT kept AND kind IS NOT NULL"""

CLEANUP_PREVIEW = f"""
WITH {_CLEANUP_CTES}
SELECT catalog_name, schema_name,
       CASE WHEN names IS NULL THEN 'unmanaged_schema' WHEN kept THEN 'kept'
            WHEN kind <> 'EXTERNAL TABLE' THEN 'drop' ELSE 'spared' END AS fate,
       count(*) AS entries, CAST(coalesce(sum(num_bytes), 0) AS BIGINT) AS num_bytes
FROM examined GROUP BY 1, 2, 3"""

MISSING_RELATIONS = f"""
WITH {NODES_CTE},
owners AS (SELECT * FROM nodes WHERE is_built AND materialized IS DISTINCT FROM 'ephemeral'),
expected AS (
    SELECT unique_id, catalog_name, schema_name, stored_name AS relation_name,
           CASE materialized WHEN 'view' THEN 'VIEW' WHEN 'table_function' THEN 'TABLE FUNCTION'
                             ELSE 'BASE TABLE' END AS expected_type,
           if(materialized = 'table_function', 'ROUTINES', 'TABLES') AS listed_in
    FROM owners
    UNION ALL
    SELECT unique_id, catalog_name, schema_name, 'tf_' || stored_name, 'TABLE FUNCTION', 'ROUTINES'
    FROM owners WHERE list_contains(post_hooks, 'create_table_function')
)
SELECT unique_id, relation_name, expected_type, relation_type AS found_type,
       if(e.listed_in IS NULL, 'missing', 'wrong_type') AS problem
FROM expected LEFT JOIN catalog_entries e USING (catalog_name, schema_name, relation_name, listed_in)
WHERE relation_type IS DISTINCT FROM expected_type"""

REBUILT_TABLES = """
WITH listed AS (
    SELECT *, list_sort(list_distinct(coalesce(column_names, []))) AS names
    FROM catalog_entries WHERE listed_in = 'TABLES'
)
SELECT *, coalesce(rows_diff = 0 AND bytes_diff = 0 AND len(missing_columns) = 0, false) AS ok
FROM (
    SELECT schema_name, relation_name, r.catalog_name AS rebuilt_catalog,
           o.num_rows - r.num_rows AS rows_diff, o.num_bytes - r.num_bytes AS bytes_diff,
           if(r.names IS NULL, NULL, [n FOR n IN o.names IF NOT list_contains(r.names, n)]) AS missing_columns,
           [n FOR n IN r.names IF NOT list_contains(o.names, n)] AS extra_columns
    FROM (FROM listed WHERE catalog_name = 'legacy') o
    LEFT JOIN (FROM listed WHERE catalog_name <> 'legacy') r USING (schema_name, relation_name)
)"""

_SHARED_BYTES = """
    8 * (count(event_id) + count(client_id) + count(member_id) + count(event_date) + count(event_month)
         + count(amount_cents)) + coalesce(sum(2 + strlen(event_type)), 0)"""

EVENT_TABLE_VOLUMES = f"""
WITH origin_columns AS (SELECT column_name FROM (DESCRIBE legacy_events)),
rebuilt_columns AS (SELECT column_name FROM (DESCRIBE member_events)),
metrics(metric, ours, theirs, missing_columns) AS (
    SELECT 'columns', (SELECT count(*) FROM origin_columns), (SELECT count(*) FROM rebuilt_columns),
           list_sort(ARRAY(FROM origin_columns EXCEPT FROM rebuilt_columns))
    UNION ALL SELECT 'rows', (SELECT count(*) FROM legacy_events), (SELECT count(*) FROM member_events), []
    UNION ALL
    SELECT 'bytes', (
        SELECT {_SHARED_BYTES} + 8 * count(imported_on) + coalesce(sum(2 + strlen(source_system)), 0)
        FROM legacy_events
    ), (
        SELECT {_SHARED_BYTES} + 8 * (count(loaded_at) + count(deleted_at))
               + coalesce(sum(2 + strlen(detail)), 0) + coalesce(sum(2 + octet_length(data_owner_id)), 0)
        FROM member_events
    ), []
)
SELECT metric, CAST(ours AS BIGINT) AS origin_value, CAST(theirs AS BIGINT) AS rebuilt_value,
       origin_value - rebuilt_value AS diff, if(metric = 'columns', len(missing_columns) = 0, diff = 0) AS ok,
       missing_columns
FROM metrics"""

_CHANGED_COLUMN_NAMES = ", ".join(
    f"CASE WHEN {_sets_differ(name)} THEN '{name}' END" for name in _VALUE_COLUMNS
)

DIFFERING_EVENTS = f"""
WITH {_SIDES_CTE},
compared AS (
    SELECT event_id, count(*) FILTER (is_origin) AS origin_rows, count(*) FILTER (NOT is_origin) AS rebuilt_rows,
           {_sets_differ("content")} AS values_differ, [{_CHANGED_COLUMN_NAMES}] AS names
    FROM (SELECT *, struct_pack({", ".join(_VALUE_COLUMNS)}) AS content FROM sides)
    GROUP BY event_id
    HAVING list(content ORDER BY content) FILTER (is_origin)
           IS DISTINCT FROM list(content ORDER BY content) FILTER (NOT is_origin)
)
SELECT event_id,
       CASE WHEN rebuilt_rows = 0 THEN 'only_origin' WHEN origin_rows = 0 THEN 'only_rebuilt'
            WHEN values_differ THEN 'values_differ' ELSE 'repeats_differ' END AS status,
       origin_rows, rebuilt_rows,
       [name FOR name IN names IF name IS NOT NULL AND origin_rows > 0 AND rebuilt_rows > 0] AS changed_columns
FROM compared"""

_COUNTER_COMPARISON = " UNION ALL ".join(
    f"""
SELECT if(grouping(event_month) = 1, 'total', 'month') AS label, event_month, '{name}' AS counter,
       count({count_expr}) FILTER (is_origin) AS origin_value,
       count({count_expr}) FILTER (NOT is_origin) AS rebuilt_value {_COHORT_GROUPING}"""
    for name, count_expr in {
        "all_count": "*",
        "event_id": "DISTINCT event_id",
        "client_id": "DISTINCT client_id",
        "event_type": "DISTINCT event_type",
    }.items()
)

DRIFTING_MONTHS = f"""
WITH {_SIDES_CTE}
SELECT *, origin_value - rebuilt_value AS diff,
       {relative_change_sql("origin_value", "rebuilt_value")} >= if(label = 'total', 0.1, 0.15) AS drifted
FROM ({_COUNTER_COMPARISON})"""

# The exact counts that ``shared_events`` estimates.
EXACT_SHARED_EVENTS = f"""
WITH {_SIDES_CTE}
SELECT if(grouping(event_month) = 1, 'total', 'month') AS label, event_month,
       count(DISTINCT event_id) FILTER (is_origin) AS origin_keys,
       count(DISTINCT event_id) FILTER (NOT is_origin) AS rebuilt_keys,
       origin_keys + rebuilt_keys - count(DISTINCT event_id) AS shared_keys {_COHORT_GROUPING}"""
