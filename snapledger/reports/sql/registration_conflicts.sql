SELECT snapshot_date, registration, count(DISTINCT [manufacturer, type_aircraft, serial_number]) AS airframes,
       count(DISTINCT owner_lessor) AS owners
FROM aircraft_entries
GROUP BY snapshot_date, registration
HAVING airframes > 1
