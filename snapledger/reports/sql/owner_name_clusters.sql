WITH RECURSIVE names AS (
    SELECT * FROM plain_names WHERE name IN (SELECT proprietaire FROM registry_raw)
), forms AS (
    SELECT DISTINCT plain, list_sort(string_split(plain, ' ')) AS words FROM names
), shortened AS (
    SELECT plain, place, plain[:place - 1] || plain[place + 1:] AS rest
    FROM (SELECT plain, unnest(generate_series(1, length(plain))) AS place FROM forms)
), links(source, target) AS (
    SELECT * FROM (
        SELECT a.plain, b.plain FROM forms a JOIN forms b USING (words)
        UNION SELECT a.plain, b.plain FROM shortened a JOIN shortened b USING (place, rest)
        UNION SELECT unnest([a.plain, b.plain]), unnest([b.plain, a.plain])
              FROM shortened a JOIN forms b ON a.rest = b.plain)
), reach AS (
    SELECT name AS owner, plain FROM names
    UNION
    SELECT owner, target FROM reach JOIN links ON source = plain
)
SELECT owner, min(plain) AS cluster, count(*) AS spellings FROM reach JOIN names USING (plain) GROUP BY owner
