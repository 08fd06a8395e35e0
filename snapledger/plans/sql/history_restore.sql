SELECT * EXCLUDE (copy)
FROM (SELECT load_id, load_ts AS timestamp, runs.* EXCLUDE (run_id, first_ts, last_ts, loads, copies),
             unnest(range(copies)) AS copy
      FROM archived_runs runs
      JOIN (SELECT DISTINCT * FROM archived_loads) ON load_ts BETWEEN first_ts AND last_ts)
