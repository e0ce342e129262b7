-- Every event with the version of its client that held when it happened.
WITH runs(run_at) AS (
    VALUES (TIMESTAMP '2022-01-01'), (TIMESTAMP '2023-01-01'), (TIMESTAMP '2024-01-01'), (TIMESTAMP '2025-01-01'),
           (TIMESTAMP '2025-04-30')
), states AS (
    SELECT client_id, run_at,
           count(*) FILTER (loaded_at <= run_at AND coalesce(deleted_at > run_at, true)) AS client_rows,
           greatest(max(loaded_at) FILTER (loaded_at <= run_at), max(deleted_at) FILTER (deleted_at <= run_at))
               AS changed_at
    FROM member_events, runs WHERE client_id IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT DISTINCT client_id, client_rows, if(client_rows = 0, run_at, changed_at) AS valid_from FROM states
), versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY client_id ORDER BY valid_from) AS valid_to
    FROM changes QUALIFY client_rows > 0
)
SELECT event_id, events.client_id, event_date, valid_from, valid_to, client_rows
FROM member_events events LEFT JOIN versions
  ON versions.client_id = events.client_id AND valid_from <= event_date AND event_date < coalesce(valid_to, 'infinity')
