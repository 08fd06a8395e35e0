SELECT * REPLACE (try_cast(regexp_extract(serial_number, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER) AS serial_number)
FROM (SELECT record.* FROM raw_records)
