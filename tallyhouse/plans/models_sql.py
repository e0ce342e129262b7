"""DuckDB SQL equivalents of the plans in ``plans.models``."""

from tallyhouse.plans.shared_sql import LIVE_EVENTS_CTE

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

_SEED_LINES_CTE = f"""
records AS (
    SELECT *, regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') AS well_quoted,
           regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{4}}') AS complete,
           [
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN [regexp_extract(line_text, '^(?:{_CSV_FIELD_PATTERN},){{' || n || '}}{_CSV_FIELD_PATTERN}', 2) FOR n IN range(5)]
           ] AS f
    FROM owner_csv_lines WHERE line_no <> 1 AND line_text <> ''
),
assessed AS (
    SELECT *, CASE
        WHEN NOT well_quoted THEN 'bad_quotes'
        WHEN NOT complete THEN 'wrong_field_count'
        WHEN NOT regexp_full_match(f[1], '[A-Za-z0-9+/]+={{0,2}}') OR length(f[1]) % 4 <> 0
            THEN 'bad_value: data_owner_id'
        WHEN NOT regexp_full_match(f[4], '-?[0-9]{{1,18}}') THEN 'bad_value: member_quota'
        WHEN length(f[5]) <> 10 OR f[5] IS DISTINCT FROM CAST(TRY_CAST(f[5] AS DATE) AS VARCHAR)
            THEN 'bad_value: active_since' END AS rejected_for
    FROM records
)"""

_LISTED_OWNERS_CTE = """
listed AS (
    SELECT lower(hex(from_base64(line_text[1:24]))) AS owner_hex, count(*) AS listings FROM owner_csv_lines
    WHERE line_no > 1 AND regexp_matches(line_text, '^[A-Za-z0-9+/]{22}==,') GROUP BY 1
)"""

STAGED_SOURCE = "SELECT * FROM legacy_events"

OWNER_SEED = f"""
WITH {_SEED_LINES_CTE}
SELECT file_name, line_no, from_base64(f[1]) AS data_owner_id, f[2] AS owner_name, f[3] AS tier,
       CAST(f[4] AS BIGINT) AS member_quota, CAST(f[5] AS DATE) AS active_since
FROM assessed WHERE rejected_for IS NULL"""

REJECTED_OWNER_LINES = f"""
WITH {_SEED_LINES_CTE}
SELECT file_name, line_no, line_text, rejected_for FROM assessed WHERE rejected_for IS NOT NULL"""

BUILT_WAREHOUSE = f"""
WITH {LIVE_EVENTS_CTE}
SELECT 'staged_events' AS node_name, 'view' AS materialized, count(*) AS row_count, false AS announced
FROM member_events
UNION ALL SELECT 'live_events', 'table', count(*), true FROM live
UNION ALL SELECT 'client_months', 'table', count(*), true FROM (SELECT DISTINCT client_id, event_month FROM live)
UNION ALL SELECT 'active_clients', 'view', count(DISTINCT client_id), false FROM live
UNION ALL
SELECT 'live_events_ctl_snapshot', 'snapshot', count(*) + 1, false FROM (SELECT DISTINCT event_month FROM live)"""

CLUSTERED_MODEL = f"""
WITH {LIVE_EVENTS_CTE}
SELECT client_id, count(*) AS row_count, count(DISTINCT data_owner_id) AS owners,
       CAST(sum(amount_cents) AS BIGINT) AS amount_cents,
       min(event_date) AS first_event, max(event_date) AS last_event
FROM live GROUP BY client_id"""

DATE_FUNCTION_CALL = f"""
WITH {LIVE_EVENTS_CTE}
SELECT CAST(event_date AS DATE) AS event_day, event_type, count(*) AS row_count,
       count(DISTINCT member_id) AS members, CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM live WHERE year(event_date) = 2024 GROUP BY 1, 2"""

OWNER_FILTER_CALL = """
SELECT event_id, lower(hex(data_owner_id)) AS owner_hex, client_id, member_id, event_type, event_date,
       amount_cents, deleted_at
FROM member_events
WHERE owner_hex IN ('a1c07e55d2094bf38e6a0b17c4f9d201', 'fe3d19a8c05b47e6b7124f90d6ac8303')"""

OWNER_CALLS = """
SELECT job_id, count(DISTINCT data_owner_id) AS owners_matched, count(event_id) AS row_count,
       CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents, max(event_date) AS last_event
FROM query_log
LEFT JOIN (SELECT DISTINCT job_id, unnest(owner_ids) AS owner FROM query_log) USING (job_id)
LEFT JOIN member_events ON lower(hex(data_owner_id)) = owner
WHERE routine_name = 'tf_member_events' GROUP BY job_id"""

DATE_CALLS = f"""
WITH {LIVE_EVENTS_CTE}
SELECT job_id, count(event_id) AS row_count, count(DISTINCT CAST(event_date AS DATE)) AS active_days,
       CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents
FROM query_log LEFT JOIN live ON CAST(event_date AS DATE) BETWEEN start_date AND end_date
WHERE routine_name = 'member_events_between' GROUP BY job_id"""

OWNER_COVERAGE = f"""
WITH {LIVE_EVENTS_CTE}, {_LISTED_OWNERS_CTE},
used AS (
    SELECT lower(hex(data_owner_id)) AS owner_hex, count(*) AS row_count, count(DISTINCT client_id) AS clients
    FROM live GROUP BY 1
)
SELECT owner_hex,
       CASE WHEN listings IS NULL THEN 'unlisted' WHEN row_count IS NULL THEN 'unused' ELSE 'covered' END AS status,
       coalesce(listings, 0) AS listings, coalesce(row_count, 0) AS row_count, coalesce(clients, 0) AS clients
FROM listed FULL JOIN used USING (owner_hex)"""

LISTED_OWNER_ROWS = f"""
WITH {LIVE_EVENTS_CTE}, {_LISTED_OWNERS_CTE}
SELECT event_id, owner_hex, client_id, event_date, amount_cents
FROM live JOIN listed ON owner_hex = lower(hex(data_owner_id))"""

COST_BY_LABEL = """
SELECT *, bytes_billed / nullif(sum(bytes_billed) OVER (PARTITION BY job_day), 0) AS day_share
FROM (
    SELECT CAST(created_at AS DATE) AS job_day, job_labels['job_type'] AS job_type,
           coalesce(job_labels['additional_info'], job_labels['node_id']) AS node, count(*) AS jobs,
           count(*) - count(bytes_billed) AS unpriced,
           CAST(coalesce(sum(bytes_billed), 0) AS BIGINT) AS bytes_billed
    FROM query_log GROUP BY 1, 2, 3
)"""
