WITH mortgages AS (
    SELECT *, count(seizing_entity) OVER (PARTITION BY snapshot_date, registration) AS seizures
    FROM aircraft_entries QUALIFY creditor IS NOT NULL
), books AS (
    SELECT snapshot_date, creditor, count(DISTINCT registration) AS aircraft,
           count(DISTINCT registration) FILTER (seizures > 0) AS seized, count(DISTINCT owner_lessor) AS debtors
    FROM mortgages GROUP BY ALL
), top_debtors AS (
    SELECT snapshot_date, creditor, owner_lessor, count(DISTINCT registration) AS financed
    FROM mortgages WHERE owner_lessor IS NOT NULL
    GROUP BY snapshot_date, creditor, owner_lessor
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, creditor ORDER BY financed DESC, owner_lessor) = 1
)
SELECT books.*, owner_lessor AS top_debtor, financed / aircraft AS top_share
FROM books LEFT JOIN top_debtors USING (snapshot_date, creditor)
