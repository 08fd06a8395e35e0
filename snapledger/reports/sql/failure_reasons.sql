SELECT regexp_replace(split_part(coalesce(error_message, ''), chr(10), 1), '[0-9]+', '#', 'g') AS reason,
       count(DISTINCT job_run_id) AS runs, count(DISTINCT account) AS accounts,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM jobs
WHERE event_type = 'Glue Job State Change' AND state = 'FAILED'
GROUP BY reason
