WITH states AS (
    SELECT registration, snapshot_date, list_sort(list(DISTINCT plain) FILTER (plain IS NOT NULL)) AS owners,
           count(creditor) > 0 AS mortgaged, count(seizing_entity) > 0 AS seized
    FROM aircraft_entries LEFT JOIN plain_names ON name = owner_lessor
    GROUP BY ALL
    HAVING count(plain) > 0
), steps AS (
    SELECT *, lag(states) OVER (PARTITION BY registration ORDER BY snapshot_date) AS old FROM states
)
SELECT registration, snapshot_date, old.snapshot_date AS previous_date,
       [owner FOR owner IN old.owners IF NOT list_contains(owners, owner)] AS sellers,
       [owner FOR owner IN owners IF NOT list_contains(old.owners, owner)] AS buyers,
       NOT list_has_any(owners, old.owners) AS complete, old.mortgaged AS was_mortgaged, old.seized AS was_seized
FROM steps
WHERE owners <> old.owners
