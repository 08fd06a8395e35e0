SELECT year, month, day, snapshot_date, row_count,
       coalesce(snapshot_date = max(snapshot_date) OVER (), false) AS latest_by_date,
       rank() OVER (ORDER BY month DESC, day DESC) = 1 AS latest_by_text
FROM folders
