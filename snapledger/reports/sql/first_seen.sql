SELECT record.*, first_date FROM (SELECT record, min(snapshot_date) AS first_date FROM records GROUP BY record)
