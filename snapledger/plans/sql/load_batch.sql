WITH orders AS (
    SELECT *, row_number() OVER (ORDER BY load_ts, load_id) AS turn FROM (SELECT DISTINCT * FROM load_requests)
), loaded AS (
    SELECT turn, record FROM orders JOIN accepted_records USING (year, month, day)
), accounts AS (
    SELECT load_id, load_ts, coalesce(row_count, 0) AS all_rows,
           (SELECT count(*) FROM loaded WHERE turn = orders.turn) AS history_rows,
           (SELECT count(*) FROM (SELECT min(turn) AS turn FROM loaded GROUP BY record)
            WHERE turn = orders.turn) AS new_records
    FROM orders LEFT JOIN folders USING (year, month, day)
)
SELECT load_id, load_ts, history_rows, all_rows - history_rows AS rejected_rows, new_records,
       sum(new_records) OVER (ORDER BY load_ts, load_id)::BIGINT AS first_seen_total
FROM accounts
