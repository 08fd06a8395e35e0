SELECT unnest(record), count(*) AS history_rows FROM accepted_records GROUP BY record
