WITH loads AS (
    SELECT timestamp, count(*) AS row_count, count(DISTINCT record) AS distinct_records,
           count(DISTINCT record) FILTER (timestamp = first_ts) AS new_records, list_sort(list(record)) AS content
    FROM (SELECT *, min(timestamp) OVER (PARTITION BY record) AS first_ts FROM history_records)
    GROUP BY timestamp
)
SELECT * EXCLUDE (content), nullif(min(timestamp) OVER (PARTITION BY content), timestamp) AS same_as FROM loads
