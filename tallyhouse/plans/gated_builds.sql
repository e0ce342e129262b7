-- Per build and cohort: its current row count, whether it drifted, and the count that was last approved.
WITH runs(number, run_at) AS (
    VALUES (1, TIMESTAMP '2025-02-01'), (2, TIMESTAMP '2025-03-01'), (3, TIMESTAMP '2025-04-01'),
           (4, TIMESTAMP '2025-04-30')
), present AS (
    SELECT number, event_id, client_id, date_trunc('month', event_month)::DATE AS event_month
    FROM runs LEFT JOIN member_events ON loaded_at <= run_at AND coalesce(deleted_at > run_at, true)
), versions AS (
    SELECT number, 'month' AS label, event_month, count(*) AS all_count, count(DISTINCT client_id) AS clients
    FROM present WHERE event_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT number, 'total', NULL, count(event_id), count(DISTINCT client_id) FROM present GROUP BY number
), latest_closed AS (
    SELECT runs.number, label, event_month, all_count, clients
    FROM runs JOIN versions ON versions.number < runs.number
    WHERE label = 'total' OR date_diff('month', event_month, run_at) BETWEEN 2 AND 36
    QUALIFY versions.number = max(versions.number) OVER (PARTITION BY runs.number, label, event_month)
), failures AS (
    SELECT old.number, old.label, old.event_month
    FROM latest_closed old LEFT JOIN versions new
      ON new.number = old.number AND new.label = old.label AND new.event_month IS NOT DISTINCT FROM old.event_month
    WHERE new.number IS NULL OR old.all_count = 0 OR old.clients = 0
       OR greatest(abs(new.all_count / old.all_count - 1), abs(new.clients / old.clients - 1))
          >= if(old.label = 'total', 0.1, 0.15)::DOUBLE
), last_passed AS (
    SELECT runs.number, max(passed.number) AS passed
    FROM runs JOIN (FROM runs ANTI JOIN failures USING (number)) passed ON passed.number <= runs.number
    GROUP BY ALL
)
SELECT run_at, label, event_month, max(current_count) AS current_count, count(failed) > 0 AS failed,
       max(approved_count) AS approved_count
FROM (
    SELECT number, label, event_month, all_count AS current_count FROM versions
    UNION ALL BY NAME SELECT *, true AS failed FROM failures
    UNION ALL BY NAME
    SELECT last_passed.number, label, event_month, all_count AS approved_count
    FROM last_passed JOIN versions ON versions.number = passed
) JOIN runs USING (number)
GROUP BY ALL
