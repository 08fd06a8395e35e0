WITH carried_over AS (
    SELECT next_date AS snapshot_date, record
    FROM records JOIN calendar USING (snapshot_date) WHERE next_date IS NOT NULL
)
SELECT snapshot_date, record.*, 'added' AS change FROM (FROM records EXCEPT FROM carried_over)
UNION ALL
SELECT snapshot_date, record.*, 'removed' FROM (FROM carried_over EXCEPT FROM records)
