WITH batch AS (
    SELECT record.*, copies,
           EXISTS (SELECT 1 FROM first_seen_records WHERE record IS NOT DISTINCT FROM counted.record) AS stored
    FROM (SELECT record, count(*) AS copies FROM raw_records GROUP BY record) counted
), marked AS (
    SELECT *, list_count(list_value(*COLUMNS(* EXCLUDE (copies, stored)))) < 13 AS has_null FROM batch
)
SELECT 'equal' AS null_rule, * EXCLUDE (copies, stored, has_null), 1 AS inserted_rows FROM marked WHERE NOT stored
UNION ALL
SELECT 'distinct', * EXCLUDE (copies, stored, has_null), if(has_null, copies, 1)
FROM marked WHERE has_null OR NOT stored
