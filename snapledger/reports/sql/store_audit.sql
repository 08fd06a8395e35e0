WITH in_history AS (
    SELECT record, count(*) AS copies, min(timestamp) AS history_ts FROM history_records GROUP BY record
), in_first_seen AS (
    SELECT record, count(*) AS copies, min(timestamp) AS first_seen_ts FROM first_seen_records GROUP BY record
)
SELECT unnest(coalesce(h.record, f.record)),
       CASE WHEN f.copies IS NULL THEN 'missing' WHEN h.copies IS NULL THEN 'orphan'
            WHEN history_ts <> first_seen_ts THEN 'wrong_time' WHEN f.copies > 1 THEN 'repeated' END AS issue,
       coalesce(h.copies, 0) AS history_rows, coalesce(f.copies, 0) AS first_seen_rows, history_ts, first_seen_ts
FROM in_history h FULL JOIN in_first_seen f ON h.record IS NOT DISTINCT FROM f.record
WHERE issue IS NOT NULL
