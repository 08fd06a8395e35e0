WITH events AS (
    SELECT *, state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'STOPPED') AS is_ending
    FROM jobs
    WHERE event_type IN ('Glue Job Run Status', 'Glue Job State Change')
      AND job_run_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT job_run_id, min(event_time) FILTER (state = 'RUNNING') AS started_at,
       max(event_time) FILTER (is_ending) AS ended_at,
       first(state ORDER BY event_time DESC, state) FILTER (is_ending) AS final_state,
       date_diff('second', started_at, ended_at) AS run_seconds,
       coalesce(final_state IN ('TIMEOUT', 'STOPPED'), true) AS unalerted
FROM events
GROUP BY job_run_id
