WITH held AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY record ORDER BY day_no) AS run
    FROM (SELECT DISTINCT * FROM records) JOIN calendar USING (snapshot_date)
)
SELECT unnest(record), min(snapshot_date) AS valid_from, last(next_date ORDER BY snapshot_date) AS valid_to,
       row_number() OVER (PARTITION BY record ORDER BY run)::INTEGER AS period_no
FROM held
GROUP BY record, run
