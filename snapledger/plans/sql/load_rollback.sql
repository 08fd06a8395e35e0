WITH kept AS (
    SELECT * FROM first_seen_records WHERE timestamp::DATE <> '2023-09-28'
), restamped AS (
    SELECT min(gone.id) AS id, min(history.timestamp) AS timestamp, gone.record
    FROM first_seen_records gone
    JOIN history_records history
      ON history.record IS NOT DISTINCT FROM gone.record AND history.timestamp::DATE <> '2023-09-28'
    ANTI JOIN kept ON kept.record IS NOT DISTINCT FROM gone.record
    GROUP BY gone.record
)
SELECT id, timestamp, record.*, false AS restamped FROM kept
UNION ALL
SELECT id, timestamp, record.*, true FROM restamped
