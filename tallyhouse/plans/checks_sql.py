"""DuckDB reference queries for ``plans.checks``."""

from tallyhouse.plans.shared_sql import (
    MONTH,
    PAIRS_CTE,
    VERSIONS_CTE,
    relative_change_sql,
    is_present_at_sql,
)
from tallyhouse.sources.tables import COUNTER_COLUMNS

_PAIR_KEY = "snapshot_name, row_id, previous_from, current_from"

_UNPIVOTED_COUNTERS = " UNION ALL ".join(
    f"SELECT *, '{name}' AS counter, p.{name} AS previous_value, c.{name} AS current_value FROM pairs"
    for name in COUNTER_COLUMNS
)
_PAIR_VALUES_CTE = f"{PAIRS_CTE}, pair_values AS ({_UNPIVOTED_COUNTERS})"

_RULES_CTE = """
ranges AS (
    SELECT snapshot_name, check_no, entry.key AS counter, entry.value.low AS low, entry.value.high AS high
    FROM (SELECT *, unnest(map_entries(limit_range)) AS entry FROM check_rules)
),
checks AS (
    SELECT c.snapshot_name, c.check_no, c.label,
           list_distinct(list_concat(c.ctl_values_list, d.ctl_values_list)) AS listed,
           coalesce(c.all_diff_limit, d.all_diff_limit) AS all_diff_limit,
           coalesce(c.all_not_decreased, d.all_not_decreased) AS all_not_decreased,
           coalesce(c.all_not_zero, d.all_not_zero) AS all_not_zero,
           least(c.from_months_ago, d.from_months_ago) AS from_months_ago,
           greatest(c.until_months_ago, d.until_months_ago) AS until_months_ago
    FROM check_rules c LEFT JOIN check_rules d ON d.snapshot_name = c.snapshot_name AND d.check_no = 0
    WHERE c.check_no <> 0
),
rules AS (
    SELECT snapshot_name, check_no, counter, rule, label, low, high, diff_limit, from_months_ago, until_months_ago
    FROM (
        SELECT c.*, counter, 'limit_range' AS rule, low, high
        FROM checks c JOIN ranges r ON r.snapshot_name = c.snapshot_name AND r.check_no IN (0, c.check_no)
        QUALIFY row_number() OVER (PARTITION BY c.snapshot_name, c.check_no, counter ORDER BY r.check_no = 0) = 1
            AND coalesce(low, high) IS NOT NULL
        UNION ALL BY NAME
        SELECT *, unnest(listed) AS counter, 'diff_limit' AS rule, all_diff_limit AS diff_limit
        FROM checks WHERE all_diff_limit <> 0 AND NOT isnan(all_diff_limit)
        UNION ALL BY NAME
        SELECT *, unnest(listed) AS counter, 'not decreased' AS rule FROM checks WHERE all_not_decreased
        UNION ALL BY NAME
        SELECT *, unnest(listed) AS counter, 'not zero' AS rule FROM checks WHERE all_not_zero
    )
)"""


def _standard_columns(
    counter: str, lower_bound: int | None = None, limited: bool = True
) -> str:
    failure_exprs = []
    if lower_bound is not None:
        failure_exprs.append(
            f"CASE WHEN p.label = 'total' AND c.{counter} < {lower_bound} THEN 'limit_range: [{lower_bound}, None]' END"
        )
    if limited:
        change_expr = relative_change_sql(f"p.{counter}", f"c.{counter}")
        failure_exprs.append(
            f"CASE WHEN {change_expr} >= CAST(diff_limit AS DOUBLE) THEN 'diff_limit: ' || diff_limit END"
        )
    return f"""
        p.{counter} AS previous_{counter}, c.{counter} AS current_{counter},
        [failure FOR failure IN [{", ".join(failure_exprs)}] IF failure IS NOT NULL] AS failed_checks_{counter}"""


STANDARD_VIOLATIONS = f"""
WITH {PAIRS_CTE}
FROM (
    SELECT {_PAIR_KEY}, p.label, p.row_cohort, {_standard_columns("all_count")}, {_standard_columns("client_id")},
           {_standard_columns("event_id", 3000)}, {_standard_columns("event_type", 9)},
           {_standard_columns("member_id", 2000, limited=False)}
    FROM (SELECT *, if(p.label = 'total', '0.1', '0.15') AS diff_limit FROM pairs)
    WHERE p.label = 'total'
       OR p.label = 'month' AND p.event_month >= DATE '2022-04-01' AND p.event_month < DATE '2025-03-01'
)
WHERE len(list_concat(*COLUMNS('failed_checks_.*'))) > 0"""

OUT_OF_RANGE = f"""
WITH {_PAIR_VALUES_CTE}
SELECT {_PAIR_KEY}, counter, previous_value, current_value, if(current_value < low, 'below', 'above') AS side
FROM pair_values
JOIN (VALUES ('all_count', 100, 500000), ('event_type', 9, NULL), ('client_id', NULL, 300)) r(counter, low, high)
    USING (counter)
WHERE current_value < low OR current_value > high"""

CHANGED_TOO_MUCH = f"""
WITH {_PAIR_VALUES_CTE}
SELECT {_PAIR_KEY}, counter, previous_value, current_value, {relative_change_sql("previous_value", "current_value")} AS change
FROM pair_values
WHERE p.all_count >= 50 AND (current_from IS NULL OR c.event_type >= 5) AND change >= 0.15"""

DECREASED = f"""
WITH {_PAIR_VALUES_CTE}
SELECT {_PAIR_KEY}, counter, p.row_cohort, previous_value, current_value, previous_value - current_value AS lost
FROM pair_values WHERE previous_value > current_value"""

ZERO_OR_MISSING = f"""
WITH {_PAIR_VALUES_CTE}
SELECT {_PAIR_KEY}, counter, previous_value, current_value,
       CASE WHEN current_from IS NULL THEN 'vanished' WHEN current_value = 0 THEN 'zero' ELSE 'null' END AS reason
FROM pair_values WHERE counter <> 'member_id' AND coalesce(current_value, 0) = 0"""

RULES_IN_FORCE = f"WITH {_RULES_CTE} FROM rules"

FAULTY_SETTINGS = f"""
WITH {_RULES_CTE}
SELECT snapshot_name, check_no, 'unknown_counter' AS problem, counter AS subject
FROM (
    SELECT snapshot_name, check_no, counter FROM ranges
    UNION SELECT snapshot_name, check_no, unnest(ctl_values_list) FROM check_rules
)
WHERE counter NOT IN {COUNTER_COLUMNS}
UNION SELECT snapshot_name, check_no, 'empty_range', counter FROM ranges WHERE low IS NULL AND high IS NULL
UNION SELECT snapshot_name, check_no, 'swapped_range', counter FROM ranges WHERE low > high
UNION SELECT snapshot_name, check_no, 'unknown_label', label
      FROM checks ANTI JOIN counter_history USING (snapshot_name, label)
UNION SELECT snapshot_name, NULL, 'no_checks', NULL FROM counter_history ANTI JOIN checks USING (snapshot_name)"""

CONFIGURED_VIOLATIONS = f"""
WITH {_PAIR_VALUES_CTE}, {_RULES_CTE}
SELECT snapshot_name, check_no, row_id, previous_from, current_from, counter, rule, previous_value, current_value
FROM pair_values JOIN rules USING (snapshot_name, counter)
WHERE p.label = rules.label
  AND (from_months_ago IS NULL OR p.event_month >= DATE '2025-04-01' - to_months(from_months_ago))
  AND (until_months_ago IS NULL OR p.event_month < DATE '2025-04-01' - to_months(until_months_ago))
  AND CASE rule WHEN 'limit_range' THEN current_value < low OR current_value > high
                WHEN 'diff_limit' THEN {relative_change_sql("previous_value", "current_value")} >= diff_limit
                WHEN 'not decreased' THEN previous_value > current_value
                ELSE coalesce(current_value, 0) = 0 END"""

SNAPSHOT_VERDICTS = f"""
WITH {PAIRS_CTE},
assessed AS (
    SELECT snapshot_name, p.label, row_id, if(
        p.label = 'total',
        {relative_change_sql("p.all_count", "c.all_count")} >= 0.1 OR {relative_change_sql("p.event_id", "c.event_id")} >= 0.1,
        p.all_count > c.all_count OR p.event_id > c.event_id
            OR coalesce(c.all_count, 0) = 0 OR coalesce(c.event_id, 0) = 0
    ) AS failed
    FROM pairs
)
SELECT snapshot_name, label, count(row_id) AS checked, count(*) FILTER (failed) AS failures,
       if(failures > 0, 'fail', 'pass') AS verdict
FROM (SELECT snapshot_name, unnest(['total', 'month']) AS label FROM versions GROUP BY snapshot_name)
LEFT JOIN assessed USING (snapshot_name, label)
GROUP BY snapshot_name, label"""

NIGHTLY_FAILURES = f"""
WITH {VERSIONS_CTE},
stood AS (
    SELECT * REPLACE (CASE WHEN valid_to <= checked_at THEN valid_to END AS valid_to)
    FROM generate_series(TIMESTAMP '2025-04-20 12:00:00', TIMESTAMP '2025-04-26 12:00:00', INTERVAL 1 DAY)
        nights(checked_at)
    JOIN versions ON valid_from <= checked_at
),
pairs AS (
    SELECT checked_at, snapshot_name, row_id, p.valid_from AS previous_from, c.valid_from AS current_from, p, c
    FROM (FROM stood QUALIFY valid_to = max(valid_to) OVER (PARTITION BY checked_at, snapshot_name, row_id)) p
    LEFT JOIN (FROM stood WHERE valid_to IS NULL) c USING (checked_at, snapshot_name, row_id)
)
SELECT checked_at, 'rows_not_decreased' AS check_name, {_PAIR_KEY},
       p.all_count AS previous_value, c.all_count AS current_value
FROM pairs WHERE p.all_count > c.all_count
UNION ALL
SELECT checked_at, 'clients_not_zero', {_PAIR_KEY}, p.client_id, c.client_id
FROM pairs WHERE coalesce(c.client_id, 0) = 0"""

LIMIT_BACKTEST = f"""
WITH {VERSIONS_CTE},
steps AS (
    SELECT *, lag(all_count) OVER (PARTITION BY snapshot_name, row_id ORDER BY valid_from) AS earlier
    FROM versions QUALIFY earlier IS NOT NULL
)
SELECT snapshot_name, label, limit_percent, count(*) AS steps,
       count(*) FILTER (change >= limit_percent / 100) AS alerts,
       count(DISTINCT valid_from) FILTER (change >= limit_percent / 100) AS alert_runs
FROM (
    SELECT *, {relative_change_sql("earlier", "all_count")} AS change, unnest([5, 10, 15, 25, 50, 90]) AS limit_percent
    FROM steps
)
GROUP BY snapshot_name, label, limit_percent"""

FAILING_MONTH_CLIENTS = f"""
WITH clients AS (
    SELECT {MONTH} AS event_month, client_id,
           count(*) FILTER ({is_present_at_sql("TIMESTAMP '2025-04-01'")}) AS previous_rows,
           count(*) FILTER ({is_present_at_sql("TIMESTAMP '2025-04-30'")}) AS current_rows,
           current_rows - previous_rows AS change
    FROM member_events WHERE event_month IS NOT NULL GROUP BY 1, 2
),
failing AS (
    SELECT event_month, CAST(sum(change) AS BIGINT) AS month_change FROM clients GROUP BY event_month
    HAVING sum(previous_rows) > 0 AND {relative_change_sql("sum(previous_rows)", "sum(current_rows)")} >= 0.15
)
SELECT event_month,
       CAST(row_number() OVER (PARTITION BY event_month ORDER BY abs(change) DESC, client_id NULLS LAST)
            AS INTEGER) AS client_rank,
       client_id, previous_rows, current_rows, change, month_change
FROM clients JOIN failing USING (event_month) WHERE change <> 0 QUALIFY client_rank <= 5"""

# The exact changes whose quantiles ``usual_changes`` estimates, in ascending order.
SORTED_CHANGES = f"""
WITH {VERSIONS_CTE},
steps AS (
    SELECT label, counter, abs(amount / nullif(lag(amount) OVER by_counter, 0) - 1) AS change
    FROM versions UNPIVOT INCLUDE NULLS (amount FOR counter IN ({", ".join(COUNTER_COLUMNS)}))
    WINDOW by_counter AS (PARTITION BY snapshot_name, row_id, counter ORDER BY valid_from)
)
SELECT label, counter, list(change ORDER BY change) AS changes FROM steps WHERE change IS NOT NULL GROUP BY ALL"""
