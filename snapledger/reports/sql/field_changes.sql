WITH value_sets AS (
    SELECT immatriculation AS registration, snapshot_date, column_name,
           coalesce(list_sort(list(DISTINCT value) FILTER (value <> '')), []) AS value_set
    FROM (FROM registry_raw UNPIVOT INCLUDE NULLS
          (value FOR column_name IN (COLUMNS(* EXCLUDE (immatriculation, year, month, day)))))
    JOIN calendar USING (year, month, day)
    WHERE immatriculation <> ''
    GROUP BY ALL
)
SELECT registration, snapshot_date, column_name, lag(snapshot_date) OVER listings AS previous_date,
       lag(value_set) OVER listings AS old_values, value_set AS new_values
FROM value_sets
WINDOW listings AS (PARTITION BY registration, column_name ORDER BY snapshot_date)
QUALIFY old_values <> new_values
