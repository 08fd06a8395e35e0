WITH catalog AS (
    SELECT object_key, version_id, landed_at FROM landed_files WHERE ends_with(object_key, '.csv')
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, version_id DESC) = 1
), reports AS (
    SELECT event ->> '$.detail.object.key' AS object_key,
           CASE WHEN regexp_full_match(event ->> 'time', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN try_strptime(event ->> 'time', '%Y-%m-%dT%H:%M:%SZ') END AS time
    FROM (SELECT try_cast(payload AS JSON) AS event FROM arrival_events)
    WHERE (event ->> 'source') = 'aws.s3' AND (event ->> 'detail-type') = 'Object Deleted'
      AND (event ->> '$.detail.bucket.name') = 'register-landing'
), deleted AS (
    SELECT object_key, count(DISTINCT time) AS times, max(time) AS deleted_at
    FROM reports WHERE object_key IS NOT NULL AND time IS NOT NULL GROUP BY object_key
)
SELECT object_key, version_id, coalesce(times, 0) AS deletions, deleted_at,
       CASE WHEN version_id IS NULL THEN 'uncataloged' WHEN deleted_at IS NULL THEN 'present'
            WHEN landed_at > deleted_at THEN 'relanded' ELSE 'gone' END AS status
FROM catalog FULL JOIN deleted USING (object_key)
