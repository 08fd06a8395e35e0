WITH RECURSIVE carried AS (
    SELECT DISTINCT [manufacturer, type_aircraft, serial_number] AS airframe, registration, snapshot_date
    FROM aircraft_entries
    WHERE COLUMNS(['manufacturer', 'type_aircraft', 'serial_number']) IS NOT NULL
), genuine AS (
    SELECT DISTINCT airframe, registration
    FROM carried
    ANTI JOIN (SELECT airframe FROM carried GROUP BY airframe, snapshot_date HAVING count(*) > 1) USING (airframe)
), links AS (
    SELECT a.registration AS source, b.registration AS target FROM genuine a JOIN genuine b USING (airframe)
), reach AS (
    SELECT registration, registration AS other FROM aircraft_entries
    UNION
    SELECT registration, target FROM reach JOIN links ON source = other
)
SELECT registration, min(other) AS lineage, count(*) AS marks FROM reach GROUP BY registration
