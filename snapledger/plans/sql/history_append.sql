SELECT load_id, load_ts AS timestamp, record.*
FROM (SELECT DISTINCT * FROM load_requests) JOIN accepted_records USING (year, month, day)
UNION ALL
SELECT NULL, * EXCLUDE (id) FROM stored_history
