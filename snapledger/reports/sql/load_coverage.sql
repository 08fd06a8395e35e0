WITH ordered AS (
    SELECT year, month, day, count(DISTINCT load_id) AS loads, min(load_ts) AS first_load_ts
    FROM load_requests GROUP BY ALL
)
SELECT year, month, day, coalesce(row_count, 0) AS row_count, coalesce(loads, 0) AS loads, first_load_ts,
       (first_load_ts::DATE - snapshot_date)::INTEGER AS days_late,
       CASE WHEN folders.row_count IS NULL THEN 'no_folder' WHEN ordered.loads IS NULL THEN 'never_loaded'
            WHEN ordered.loads > 1 THEN 'reloaded' WHEN days_late > 0 THEN 'late' ELSE 'ok' END AS status
FROM folders FULL JOIN ordered USING (year, month, day)
