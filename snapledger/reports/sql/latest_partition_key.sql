SELECT 'date' AS folder_order, year, month, day FROM calendar WHERE next_date IS NULL
UNION ALL
(SELECT 'text', NULL, month, day FROM folders ORDER BY month DESC, day DESC LIMIT 1)
