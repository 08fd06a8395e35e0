WITH bases AS (
    SELECT registration, snapshot_date, any_value(home_airfield) AS to_airfield
    FROM aircraft_entries GROUP BY ALL HAVING count(DISTINCT home_airfield) = 1
), routes AS (
    SELECT from_airfield, to_airfield, count(*) AS moves, count(DISTINCT registration) AS aircraft,
           max(snapshot_date) AS last_date
    FROM (SELECT *, lag(to_airfield) OVER (PARTITION BY registration ORDER BY snapshot_date) AS from_airfield
          FROM bases)
    WHERE from_airfield <> to_airfield
    GROUP BY ALL
)
SELECT there.from_airfield, there.to_airfield, there.moves, there.aircraft,
       there.moves - coalesce(back.moves, 0) AS net_moves, there.last_date
FROM routes there
LEFT JOIN routes back ON back.from_airfield = there.to_airfield AND back.to_airfield = there.from_airfield
