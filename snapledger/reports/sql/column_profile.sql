SELECT snapshot_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INTEGER AS max_length
FROM (FROM registry_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (year, month, day)))))
JOIN calendar USING (year, month, day)
GROUP BY snapshot_date, column_name
