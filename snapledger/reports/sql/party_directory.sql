WITH mentions AS (
    SELECT snapshot_date, registration, unnest(['owner', 'lessee', 'creditor', 'seizer']) AS role,
           unnest([owner_lessor, beneficiary, creditor, seizing_entity]) AS name,
           unnest([owner_address, beneficiary_address, creditor_address, seizing_entity_address]) AS address
    FROM entries
)
SELECT plain AS party, list_sort(list(DISTINCT role)) AS roles, count(DISTINCT name) AS spellings,
       count(DISTINCT registration) AS aircraft, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       first(address ORDER BY snapshot_date DESC, address) FILTER (address IS NOT NULL) AS address
FROM mentions JOIN plain_names USING (name)
GROUP BY plain
