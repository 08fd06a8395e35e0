SELECT id, timestamp, record.*, count(*) OVER (PARTITION BY record) - 1 AS removed_rows
FROM first_seen_records
QUALIFY row_number() OVER (PARTITION BY record ORDER BY timestamp, id) = 1
