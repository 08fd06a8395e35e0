WITH owned AS (
    SELECT *, count(DISTINCT owner_lessor) OVER (PARTITION BY registration) AS owners
    FROM newest_entries WHERE registration IS NOT NULL AND owner_lessor IS NOT NULL
)
SELECT owner_lessor AS owner, count(DISTINCT registration) AS aircraft,
       count(DISTINCT registration) FILTER (owners > 1) AS co_owned,
       count(DISTINCT registration) FILTER (beneficiary IS NOT NULL) AS leased,
       count(DISTINCT registration) FILTER (creditor IS NOT NULL) AS mortgaged,
       count(DISTINCT registration) FILTER (seizing_entity IS NOT NULL) AS seized,
       rank() OVER (ORDER BY aircraft DESC) AS fleet_rank
FROM owned
GROUP BY owner_lessor
