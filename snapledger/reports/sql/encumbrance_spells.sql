WITH listings AS (
    SELECT *, row_number() OVER by_date AS listing_no, lead(snapshot_date) OVER by_date AS next_listing
    FROM (SELECT DISTINCT registration, snapshot_date FROM aircraft_entries)
    WINDOW by_date AS (PARTITION BY registration ORDER BY snapshot_date)
), shown AS (
    SELECT *, listing_no - row_number() OVER (PARTITION BY registration, kind, party ORDER BY listing_no) AS run
    FROM (SELECT DISTINCT registration, snapshot_date, unnest(['lease', 'mortgage', 'seizure']) AS kind,
                          unnest([beneficiary, creditor, seizing_entity]) AS party
          FROM aircraft_entries)
    JOIN listings USING (registration, snapshot_date)
    WHERE party IS NOT NULL
)
SELECT registration, kind, party, min(snapshot_date) AS start_date, max(snapshot_date) AS last_date,
       last(next_listing ORDER BY snapshot_date) AS ended_on, (last_date - start_date)::INTEGER AS days
FROM shown
GROUP BY registration, kind, party, run
