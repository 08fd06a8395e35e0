WITH newest AS (
    SELECT * FROM dated_files
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, version_id DESC) = 1
)
SELECT stem, min(key_date) AS first_date, max(key_date) AS last_date, count(*) AS files,
       octet_length(body) AS size_bytes
FROM (SELECT *, row_number() OVER (PARTITION BY stem ORDER BY key_date)
                - row_number() OVER (PARTITION BY stem, body ORDER BY key_date) AS run
      FROM newest)
GROUP BY stem, body, run
HAVING files > 1
