WITH endings AS (
    SELECT *, row_number() OVER in_order AS event_no, lead(event_time) OVER in_order AS next_time
    FROM (SELECT DISTINCT account, region, job_name, event_time, job_run_id, state
          FROM jobs WHERE event_type = 'Glue Job State Change' AND state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT'))
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_order AS (PARTITION BY account, region, job_name ORDER BY event_time, job_run_id, state)
), failures AS (
    SELECT *, event_no - row_number() OVER (PARTITION BY account, region, job_name ORDER BY event_no) AS run
    FROM endings WHERE state <> 'SUCCEEDED'
)
SELECT account, region, job_name,
       row_number() OVER (PARTITION BY account, region, job_name ORDER BY run)::INTEGER AS outage_no,
       min(event_time) AS started_at, count(*) AS failures, last(next_time ORDER BY event_no) AS recovered_at,
       date_diff('second', started_at, recovered_at) AS outage_seconds
FROM failures
GROUP BY account, region, job_name, run
