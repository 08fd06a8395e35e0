SELECT *, row_count / baseline AS ratio,
       CASE WHEN ratio < 0.8 THEN 'short' WHEN ratio > 1.25 THEN 'large' ELSE 'ok' END AS verdict
FROM (SELECT snapshot_date, row_count,
             (SELECT median(row_count) FROM calendar WHERE day_no BETWEEN c.day_no - 5 AND c.day_no - 1) AS baseline
      FROM calendar c)
