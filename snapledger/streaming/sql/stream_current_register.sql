SELECT DISTINCT record.*, snapshot_date AS last_date, next_date IS NULL AS active
FROM records JOIN calendar USING (snapshot_date)
WHERE record.registration <> ''
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY record.registration)
