WITH RECURSIVE leases AS (
    SELECT DISTINCT owner_lessor, beneficiary FROM newest_entries WHERE beneficiary IS NOT NULL
), reached(party, hops, origin) USING KEY (party) AS (
    SELECT DISTINCT owner_lessor, 0, owner_lessor
    FROM newest_entries WHERE owner_lessor IS NOT NULL AND seizing_entity IS NOT NULL
    UNION ALL
    SELECT beneficiary, min(hops) + 1, min(origin)
    FROM reached JOIN leases ON owner_lessor = party
    WHERE beneficiary NOT IN (SELECT party FROM recurring.reached)
    GROUP BY beneficiary
)
SELECT * FROM reached
