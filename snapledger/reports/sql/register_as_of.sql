WITH picks AS (
    SELECT as_of, max(snapshot_date) AS snapshot_date
    FROM load_requests
    JOIN calendar USING (year, month, day)
    JOIN (SELECT unnest(['2023-09-01', '2024-01-01', '2024-05-01', '2024-09-30', '2025-01-01']::DATE[]) AS as_of)
      ON load_ts <= as_of
    GROUP BY as_of
)
SELECT DISTINCT as_of, snapshot_date, record.* FROM picks JOIN records USING (snapshot_date)
