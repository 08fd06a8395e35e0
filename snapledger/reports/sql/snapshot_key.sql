SELECT *, count(*) OVER (PARTITION BY object_key) AS visits
FROM (SELECT page_id, fetched_at::DATE AS snapshot_date, strftime(fetched_at, '%Y') AS year,
             strftime(fetched_at, '%b') AS month, strftime(fetched_at, '%d') AS day,
             strftime(fetched_at, 'registry/year=%Y/month=%b/day=%d/') || stem
                 || strftime(fetched_at, '_%Y-%m-%d.csv') AS object_key
      FROM listing_pages)
