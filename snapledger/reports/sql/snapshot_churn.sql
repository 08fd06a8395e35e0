WITH states AS (
    SELECT record.registration, day_no, list_sort(list(DISTINCT record)) AS state
    FROM records JOIN calendar USING (snapshot_date) WHERE record.registration <> '' GROUP BY ALL
), steps AS (
    SELECT coalesce(now.day_no, old.day_no + 1) AS day_no,
           CASE WHEN now.day_no IS NULL THEN 'departed'
                WHEN now.day_no = min(now.day_no) OVER (PARTITION BY now.registration) THEN 'entered'
                WHEN old.day_no IS NULL THEN 'returned'
                WHEN now.state IS DISTINCT FROM old.state THEN 'changed'
                ELSE 'unchanged' END AS kind
    FROM states now FULL JOIN states old ON now.registration = old.registration AND now.day_no = old.day_no + 1
)
SELECT snapshot_date, count(*) FILTER (kind = 'entered') AS entered, count(*) FILTER (kind = 'returned') AS returned,
       count(*) FILTER (kind = 'departed') AS departed, count(*) FILTER (kind = 'changed') AS changed,
       count(*) FILTER (kind = 'unchanged') AS unchanged
FROM calendar LEFT JOIN steps USING (day_no)
GROUP BY snapshot_date
