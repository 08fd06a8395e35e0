WITH RECURSIVE parties AS (
    SELECT * FROM (SELECT DISTINCT registration, snapshot_date, unnest([owner_lessor, beneficiary]) AS party
                   FROM aircraft_entries)
    WHERE party IS NOT NULL
), links AS (
    SELECT DISTINCT a.party AS source, b.party AS target
    FROM parties a JOIN parties b USING (registration, snapshot_date)
), reach AS (
    SELECT party, party AS other FROM parties
    UNION
    SELECT party, target FROM reach JOIN links ON source = other
)
SELECT party, min(other) AS network, count(*) AS network_size FROM reach GROUP BY party
