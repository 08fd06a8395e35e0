WITH holdings AS (
    SELECT (coalesce(next_date, last_date) - first_date)::INTEGER AS days, next_date IS NOT NULL AS finished
    FROM (SELECT min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
          FROM aircraft_entries WHERE owner_lessor IS NOT NULL GROUP BY registration, owner_lessor)
    JOIN calendar ON snapshot_date = last_date
), endings AS (
    SELECT days, (SELECT count(*) FROM holdings others WHERE others.days >= holdings.days) AS at_risk, count(*) AS ended
    FROM holdings WHERE finished GROUP BY days
)
SELECT *, product(1 - ended / at_risk) OVER (ORDER BY days) AS survival FROM endings
