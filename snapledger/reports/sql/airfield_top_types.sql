WITH based AS (
    SELECT * FROM newest_entries
    WHERE COLUMNS(['registration', 'home_airfield', 'manufacturer', 'type_aircraft']) IS NOT NULL
), kinds AS (
    SELECT home_airfield, manufacturer, type_aircraft, count(DISTINCT registration) AS aircraft FROM based GROUP BY ALL
)
SELECT home_airfield,
       row_number() OVER (PARTITION BY home_airfield ORDER BY aircraft DESC, manufacturer, type_aircraft)::INT AS place,
       manufacturer, type_aircraft, aircraft,
       (SELECT count(DISTINCT registration) FROM based WHERE home_airfield = kinds.home_airfield) AS airfield_aircraft
FROM kinds
QUALIFY place <= 3
