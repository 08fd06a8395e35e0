WITH expected AS (
    SELECT stem, last_day, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS key_date
    FROM (SELECT stem, min(key_date) AS first_day, max(max(key_date)) OVER () AS last_day
          FROM dated_files GROUP BY stem)
), missing AS (
    SELECT *, key_date - row_number() OVER (PARTITION BY stem ORDER BY key_date)::INTEGER AS run
    FROM expected ANTI JOIN dated_files USING (stem, key_date)
)
SELECT stem, min(key_date) AS gap_start, max(key_date) AS gap_end, count(*)::INTEGER AS missing_days,
       bool_or(key_date = last_day) AS ongoing
FROM missing
GROUP BY stem, run
