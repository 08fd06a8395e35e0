SELECT DISTINCT account, region, event_time AS crawled_at
FROM jobs crawl
WHERE event_type = 'Glue Crawler State Change' AND state = 'Succeeded'
  AND account IS NOT NULL AND region IS NOT NULL AND event_time IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM jobs
      WHERE event_type = 'Glue Job Run Status' AND state = 'RUNNING'
        AND account = crawl.account AND region = crawl.region
        AND event_time BETWEEN crawl.event_time AND crawl.event_time + INTERVAL 180 SECOND)
