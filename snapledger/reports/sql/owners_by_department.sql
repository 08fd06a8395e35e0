SELECT snapshot_date,
       coalesce([run FOR run IN regexp_extract_all(owner_address, '[0-9]+') IF length(run) = 5][-1][:2],
                'unknown') AS department,
       count(DISTINCT owner_lessor) AS owners, count(DISTINCT registration) AS aircraft
FROM aircraft_entries
WHERE owner_lessor IS NOT NULL
GROUP BY ALL
