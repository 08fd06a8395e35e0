WITH held AS (
    SELECT record, timestamp, count(*) AS copies, dense_rank() OVER (ORDER BY timestamp) AS load_no
    FROM history_records GROUP BY record, timestamp
)
SELECT unnest(record), min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS loads, copies
FROM (SELECT *, load_no - row_number() OVER (PARTITION BY record, copies ORDER BY load_no) AS run FROM held)
GROUP BY record, copies, run
