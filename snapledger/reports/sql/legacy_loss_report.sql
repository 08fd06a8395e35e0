WITH picked AS (
    SELECT today.snapshot_date, earlier.snapshot_date AS picked_date, earlier.month, earlier.day, earlier.row_count
    FROM calendar today JOIN calendar earlier ON earlier.snapshot_date <= today.snapshot_date
    QUALIFY rank() OVER (PARTITION BY today.snapshot_date ORDER BY earlier.month DESC, earlier.day DESC) = 1
), missed AS (
    SELECT snapshot_date, record FROM records
    EXCEPT
    SELECT picked.snapshot_date, record FROM picked JOIN records ON records.snapshot_date = picked_date
)
SELECT snapshot_date, month AS picked_month, day AS picked_day, count(*) AS picked_snapshots,
       sum(row_count)::BIGINT AS picked_rows,
       (SELECT count(*) FROM missed WHERE missed.snapshot_date = picked.snapshot_date) AS missed_records
FROM picked
GROUP BY snapshot_date, month, day
