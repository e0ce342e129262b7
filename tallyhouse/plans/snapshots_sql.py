"""DuckDB SQL equivalents of ``plans.snapshots``, without the ``row_id`` fingerprint."""

from tallyhouse.plans.shared_sql import (
    LIVE_EVENTS_CTE,
    MONTH,
    NOW,
    STANDARD_COUNTERS,
    relative_change_sql,
    is_present_at_sql,
)


def _standard_snapshots_cte(run_times: str) -> str:
    """Return CTEs defining ``snapshots``: the standard snapshot recomputed as of each of ``run_times``."""
    return f"""
times AS (SELECT CAST(unnest({run_times}) AS TIMESTAMP) AS run_at),
counted AS (
    SELECT run_at, {MONTH} AS event_month, event_id, client_id, event_type
    FROM times LEFT JOIN member_events
      ON {is_present_at_sql("run_at")} AND CAST(event_date AS DATE) <= CAST(run_at AS DATE)
),
snapshots AS (
    SELECT run_at, 'month' AS label, event_month, {STANDARD_COUNTERS}
    FROM counted WHERE event_id IS NOT NULL GROUP BY run_at, event_month
    UNION ALL
    SELECT run_at, 'total', NULL, {STANDARD_COUNTERS} FROM counted GROUP BY run_at
)"""


def _period_counters_sql(table: str, period: str, *distinct_columns: str) -> str:
    counters = {
        "all_count": "count(*)",
        **{name: f"count(DISTINCT {name})" for name in distinct_columns},
    }
    return " UNION ALL ".join(
        f"""
SELECT '{table}' AS table_name, 'period' AS label, CAST({period} AS DATE) AS period,
       '{name}' AS counter, {agg_expr} AS counter_value
FROM {table} GROUP BY 3
UNION ALL SELECT '{table}', 'total', NULL, '{name}', {agg_expr} FROM {table}"""
        for name, agg_expr in counters.items()
    )


def _quarter_counters_sql(name: str, condition: str) -> str:
    counters = "count(*) AS all_count, count(DISTINCT event_id) AS event_id, count(DISTINCT client_id) AS client_id"
    return f"""
SELECT '{name}' AS snapshot_name, 'quarter' AS label,
       CAST(date_trunc('quarter', event_month) AS DATE) AS event_quarter, {counters}
FROM member_events WHERE {condition} GROUP BY 3
UNION ALL SELECT '{name}', 'total', NULL, {counters} FROM member_events WHERE {condition}"""


MONTH_AND_TOTAL = f"""
WITH {LIVE_EVENTS_CTE}, counted AS (SELECT * FROM live WHERE event_date < DATE '2025-05-01')
SELECT {NOW} AS updated_at, event_month, 'month' AS label, {STANDARD_COUNTERS},
       CAST(json_object('label', 'month', 'event_month', event_month) AS VARCHAR) AS row_cohort
FROM counted GROUP BY event_month
UNION ALL SELECT {NOW}, NULL, 'total', {STANDARD_COUNTERS}, '{{"label":"total"}}' FROM counted"""

MULTI_LEVEL_COUNTERS = f"""
WITH {LIVE_EVENTS_CTE}
SELECT CASE grouping(owner_hex, client_id, event_month, event_type)
           WHEN 7 THEN 'owner' WHEN 9 THEN 'client_month' WHEN 12 THEN 'month_type' WHEN 14 THEN 'type'
           ELSE 'total' END AS label,
       owner_hex, client_id, event_month, event_type,
       count(*) AS all_count, count(DISTINCT event_id) AS event_id, count(DISTINCT member_id) AS member_id
FROM (SELECT *, lower(hex(data_owner_id)) AS owner_hex FROM live)
GROUP BY GROUPING SETS ((owner_hex), (client_id, event_month), (event_month, event_type), (event_type), ())"""

CUSTOM_COUNTERS = f"""
WITH {LIVE_EVENTS_CTE}
SELECT if(grouping(client_id) = 1, 'total', 'client') AS label, client_id, count(*) AS all_count,
       count(DISTINCT member_id) AS member_id,
       count(DISTINCT member_id) FILTER (event_type = 'refund') AS refund_members,
       count(*) FILTER (data_owner_id IS NULL) AS ownerless,
       CAST(sum(amount_cents) AS BIGINT) AS amount_sum, max(amount_cents) AS amount_max,
       avg(amount_cents) AS amount_mean, max(loaded_at) AS last_loaded
FROM live GROUP BY GROUPING SETS ((client_id), ())"""

_CLAIMS_OR_LARGE = """
    deleted_at IS NULL AND (event_type = 'claim' OR amount_cents >= 10000) AND event_date < DATE '2025-05-01'"""

FILTERED_QUARTERS = f"""
{_quarter_counters_sql("claims_or_large", _CLAIMS_OR_LARGE)}
UNION ALL {_quarter_counters_sql("deleted_early", "deleted_at < loaded_at")}"""

MEMBER_COHORTS = f"""
WITH {LIVE_EVENTS_CTE}
SELECT *, CAST(if(label = 'member', json_object('label', label, 'member_id', member_id),
                  json_object('label', label, 'event_month', event_month, 'member_id', member_id))
               AS VARCHAR) AS row_cohort
FROM (
    SELECT if(grouping(event_month) = 1, 'member', 'member_month') AS label, member_id, event_month,
           count(*) AS all_count, count(DISTINCT event_id) AS event_id, count(DISTINCT event_type) AS event_type
    FROM live GROUP BY GROUPING SETS ((member_id), (member_id, event_month))
)"""

MULTI_TABLE_COUNTERS = " UNION ALL ".join(
    [
        _period_counters_sql(
            "orders",
            "date_trunc('month', o_orderdate)",
            "o_orderkey",
            "o_custkey",
            "o_orderstatus",
        ),
        _period_counters_sql(
            "lineitem",
            "date_trunc('month', l_shipdate)",
            "l_orderkey",
            "l_partkey",
            "l_suppkey",
        ),
        _period_counters_sql("events", "ts", "event_id", "user_id", "event_type"),
        _period_counters_sql(
            "member_events", MONTH, "event_id", "client_id", "event_type"
        ),
    ]
)

JOINED_VIEW = """
SELECT CASE grouping(n_name, order_year) WHEN 0 THEN 'nation_year' WHEN 1 THEN 'nation' ELSE 'total' END AS label,
       n_name, order_year, count(*) AS all_count, count(DISTINCT o_orderkey) AS o_orderkey,
       count(DISTINCT c_custkey) AS c_custkey, count(DISTINCT l_partkey) AS l_partkey
FROM (
    SELECT *, CAST(year(o_orderdate) AS INTEGER) AS order_year
    FROM lineitem
    LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
)
GROUP BY GROUPING SETS ((n_name), (n_name, order_year), ())"""

DAILY_BACKFILL = f"""
WITH {_standard_snapshots_cte("generate_series(DATE '2025-03-01', DATE '2025-04-30', INTERVAL 1 DAY)")}
SELECT * FROM snapshots"""

INCREMENTAL_RECOUNT = f"""
SELECT client_id, event_month,
       CASE WHEN NOT bool_or(was) THEN 'insert' WHEN NOT bool_or(is_now) THEN 'delete' ELSE 'update' END AS action,
       count(*) FILTER (is_now) AS all_count, count(DISTINCT event_id) FILTER (is_now) AS event_id,
       count(DISTINCT member_id) FILTER (is_now) AS member_id
FROM (
    SELECT client_id, {MONTH} AS event_month, event_id, member_id,
           {is_present_at_sql("TIMESTAMP '2025-04-19'")} AS was, {is_present_at_sql("TIMESTAMP '2025-04-26'")} AS is_now
    FROM member_events
)
GROUP BY client_id, event_month HAVING bool_or(was <> is_now)"""

SCHEDULED_HISTORY = f"""
WITH {_standard_snapshots_cte("['2025-01-01', '2025-02-01', '2025-03-01', '2025-04-01', '2025-04-30']")}
SELECT label, event_month, run_at AS valid_from, valid_to, all_count, event_id, client_id, event_type
FROM snapshots JOIN (SELECT run_at, lead(run_at) OVER (ORDER BY run_at) AS valid_to FROM times) USING (run_at)
WHERE valid_to IS NULL OR valid_to >= DATE '2025-02-28'"""

BUILD_AND_CHECK = f"""
WITH {_standard_snapshots_cte("['2025-04-01', '2025-04-30']")},
long AS (UNPIVOT snapshots ON all_count, event_id, client_id, event_type INTO NAME counter VALUE amount),
compared AS (
    SELECT p.label, p.event_month, p.counter, p.amount AS previous_value, c.amount AS current_value
    FROM long p LEFT JOIN long c ON c.run_at > p.run_at AND c.label = p.label AND c.counter = p.counter
                                AND c.event_month IS NOT DISTINCT FROM p.event_month
    WHERE p.run_at = DATE '2025-04-01'
      AND (p.label = 'total' OR p.event_month >= DATE '2022-04-01' AND p.event_month < DATE '2025-03-01')
)
SELECT label, event_month, counter, 'diff_limit' AS rule, previous_value, current_value FROM compared
WHERE {relative_change_sql("previous_value", "current_value")} >= if(label = 'total', 0.1, 0.15)
UNION ALL
SELECT label, event_month, counter, 'limit_range', previous_value, current_value FROM compared
WHERE label = 'total'
  AND (counter = 'event_type' AND current_value < 9 OR counter = 'event_id' AND current_value < 3000)"""

# Exact baselines for the two plans that use approximate distinct counts.
EXACT_MONTH_TYPE_COUNTERS = f"""
WITH {LIVE_EVENTS_CTE}
SELECT CASE grouping(event_month, event_type) WHEN 0 THEN 'month_type' WHEN 1 THEN 'month' ELSE 'total' END AS label,
       event_month, event_type, count(*) AS all_count, count(DISTINCT event_id) AS event_id,
       count(DISTINCT client_id) AS client_id, count(DISTINCT member_id) AS member_id
FROM live GROUP BY ROLLUP (event_month, event_type)"""

EXACT_ROLLING_COUNTERS = f"""
WITH {LIVE_EVENTS_CTE},
spans AS (SELECT event_month AS last_month, unnest([1, 3, 12]) AS span_months FROM live GROUP BY event_month)
SELECT last_month AS event_month, span_months, count(*) AS all_count,
       count(DISTINCT client_id) AS client_id, count(DISTINCT member_id) AS member_id
FROM spans JOIN live ON date_diff('month', live.event_month, last_month) BETWEEN 0 AND span_months - 1
GROUP BY last_month, span_months"""
