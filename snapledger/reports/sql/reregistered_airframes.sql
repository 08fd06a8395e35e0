WITH listings AS (
    SELECT manufacturer, type_aircraft, serial_number, registration, snapshot_date, list(owner_lessor) AS owners
    FROM aircraft_entries
    WHERE COLUMNS(['manufacturer', 'type_aircraft', 'serial_number']) IS NOT NULL
    GROUP BY ALL
), marks AS (
    SELECT manufacturer, type_aircraft, serial_number, registration,
           min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
           arg_min(owners, snapshot_date) AS first_owners, arg_max(owners, snapshot_date) AS last_owners
    FROM listings GROUP BY ALL
)
SELECT manufacturer, type_aircraft, serial_number, old.registration AS old_registration,
       registration AS new_registration, old.last_date AS old_last_date, first_date AS new_first_date,
       list_has_any(old.last_owners, first_owners) AS same_owner
FROM (SELECT *, lag(marks) OVER (PARTITION BY manufacturer, type_aircraft, serial_number
                                 ORDER BY first_date, registration) AS old
      FROM marks)
WHERE old.last_date < first_date
