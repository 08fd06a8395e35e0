WITH distinct_records AS (
    SELECT record.*, first_date FROM (SELECT record, min(snapshot_date) AS first_date FROM records GROUP BY record)
), keyed AS (
    SELECT * EXCLUDE (cells),
           [trim(regexp_replace(lower(strip_accents(coalesce(cell, ''))), '[^\p{L}\p{N}]+', ' ', 'g'))
            FOR cell IN cells] AS plain
    FROM (SELECT *, list_value(*COLUMNS(* EXCLUDE (first_date))) AS cells FROM distinct_records)
)
SELECT * EXCLUDE (plain), min(first_date) OVER alike AS group_first_date, count(*) OVER alike AS variants
FROM keyed
WINDOW alike AS (PARTITION BY plain)
QUALIFY variants > 1
