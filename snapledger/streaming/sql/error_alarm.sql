SELECT function_name, date_trunc('minute', ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       sum(errors)::BIGINT AS error_sum
FROM run_metrics
GROUP BY function_name, window_start
HAVING error_sum >= 1
