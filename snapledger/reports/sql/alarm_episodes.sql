WITH alarmed AS (
    SELECT function_name, date_trunc('minute', ts) AS minute, sum(errors) AS error_sum
    FROM run_metrics GROUP BY ALL HAVING error_sum >= 1
)
SELECT function_name, min(minute) AS raised_at, max(minute) + INTERVAL 1 MINUTE AS cleared_at, count(*) AS minutes,
       sum(error_sum)::BIGINT AS error_sum
FROM (SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY function_name ORDER BY minute)) AS run FROM alarmed)
GROUP BY function_name, run
