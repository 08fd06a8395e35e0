WITH stages(stage, has_newest) AS (
    VALUES ('loaded', false), ('stopped', false), ('restarted', true), ('replayed', true)
)
SELECT stage, count(day_no) AS history_rows, count(DISTINCT record) AS first_seen_rows
FROM stages
LEFT JOIN (accepted_records JOIN calendar USING (year, month, day)) ON has_newest OR next_date IS NOT NULL
GROUP BY stage
