WITH announced AS (
    SELECT event ->> '$.detail.object.key' AS object_key, event ->> '$.detail.object.version-id' AS version_id,
           count(*) AS events, min(received_at) AS first_received_at
    FROM (SELECT *, try_cast(payload AS JSON) AS event FROM arrival_events)
    WHERE (event ->> 'source') = 'aws.s3' AND (event ->> 'detail-type') = 'Object Created'
      AND (event ->> '$.detail.bucket.name') = 'register-landing' AND object_key IS NOT NULL AND version_id IS NOT NULL
    GROUP BY ALL
)
SELECT object_key, version_id,
       CASE WHEN events IS NULL THEN 'unannounced' WHEN body IS NULL THEN 'unknown_file' ELSE 'matched' END AS status,
       coalesce(events, 0) AS deliveries, first_received_at,
       floor((epoch_us(first_received_at) - epoch_us(landed_at)) / 1e6)::BIGINT AS delay_seconds
FROM landed_files FULL JOIN announced USING (object_key, version_id)
