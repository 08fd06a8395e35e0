SELECT target, timestamp, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       sum(len([cell FOR cell IN cells IF cell IS NULL]))::BIGINT AS null_values,
       sum(len([cell FOR cell IN cells IF cell = '']))::BIGINT AS empty_values
FROM (SELECT target, id, timestamp, list_value(*COLUMNS(* EXCLUDE (target, id, timestamp))) AS cells
      FROM (SELECT 'history' AS target, * FROM stored_history UNION ALL SELECT 'first_seen', * FROM stored_first_seen))
GROUP BY target, timestamp
