WITH members AS (
    SELECT snapshot_date, registration, owner_lessor, unnest(['model', 'manufacturer', 'total']) AS level,
           unnest([manufacturer, manufacturer, NULL]) AS manufacturer,
           unnest([type_aircraft, NULL, NULL]) AS type_aircraft
    FROM aircraft_entries
)
SELECT *, aircraft / max(aircraft) OVER (PARTITION BY snapshot_date) AS share
FROM (SELECT snapshot_date, level, manufacturer, type_aircraft, count(DISTINCT registration) AS aircraft,
             count(DISTINCT owner_lessor) AS owners
      FROM members GROUP BY ALL)
