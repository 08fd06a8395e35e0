WITH forms AS (
    SELECT DISTINCT plain, list_distinct([plain[place:place + 2] FOR place IN range(1, length(plain) - 1)]) AS grams
    FROM plain_names WHERE name IN (SELECT unnest([proprietaire, locataire]) FROM registry_raw)
), postings AS (
    SELECT DISTINCT plain, len(grams) AS size, unnest(grams) AS gram FROM forms
)
SELECT a.plain AS name_a, b.plain AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM postings a JOIN postings b ON a.gram = b.gram AND a.plain < b.plain
GROUP BY a.plain, b.plain, a.size, b.size
HAVING similarity >= 0.7
