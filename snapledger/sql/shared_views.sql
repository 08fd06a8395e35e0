-- Common table expressions that every definition may use. `record` is the 13 register values as one struct.
WITH raw_records AS (
    SELECT year, month, day,
           {'registration': immatriculation, 'manufacturer': constructeur, 'type_aircraft': modele,
            'serial_number': numero_serie, 'home_airfield': aerodrome_attache,
            'owner_lessor': proprietaire, 'owner_address': adresse_proprietaire,
            'beneficiary': locataire, 'beneficiary_address': adresse_locataire,
            'creditor': creancier_hypotheque, 'creditor_address': adresse_creancier,
            'seizing_entity': personne_saisissante, 'seizing_entity_address': adresse_personne_saisissante} AS record
    FROM registry_raw
), folders AS (
    SELECT year, month, day, count(*) AS row_count,
           CASE WHEN strftime(parsed, '%Y/%b/%d') = concat_ws('/', year, month, day) AND year >= '0001'
                THEN parsed::DATE END AS snapshot_date
    FROM (SELECT *, try_strptime(concat_ws('/', year, month, day), '%Y/%b/%d') AS parsed FROM registry_raw)
    GROUP BY ALL
), calendar AS (
    SELECT *, row_number() OVER by_date AS day_no,
           lag(snapshot_date) OVER by_date AS previous_date, lead(snapshot_date) OVER by_date AS next_date
    FROM folders WHERE snapshot_date IS NOT NULL
    WINDOW by_date AS (ORDER BY snapshot_date)
), records AS (
    SELECT snapshot_date, record FROM raw_records JOIN calendar USING (year, month, day)
), entries AS (
    SELECT snapshot_date, nullif(COLUMNS(* EXCLUDE (snapshot_date)), '')
    FROM (SELECT snapshot_date, record.* FROM records)
), aircraft_entries AS (
    SELECT * FROM entries WHERE registration IS NOT NULL
), newest_entries AS (
    SELECT * FROM entries WHERE snapshot_date = (SELECT max(snapshot_date) FROM calendar)
), accepted_records AS (
    SELECT year, month, day, struct_pack(*COLUMNS(* EXCLUDE (year, month, day))) AS record
    FROM (SELECT year, month, day, left(COLUMNS(* EXCLUDE (year, month, day)), 255)
          FROM (SELECT year, month, day, record.* FROM raw_records)
          WHERE coalesce(length(rtrim(COLUMNS(* EXCLUDE (year, month, day)), ' ')), 0) <= 255)
), history_records AS (
    SELECT id, timestamp, struct_pack(*COLUMNS(* EXCLUDE (id, timestamp))) AS record FROM stored_history
), first_seen_records AS (
    SELECT id, timestamp, struct_pack(*COLUMNS(* EXCLUDE (id, timestamp))) AS record FROM stored_first_seen
), plain_names AS (
    SELECT name, trim(regexp_replace(lower(strip_accents(name)), '[^\p{L}\p{N}]+', ' ', 'g')) AS plain
    FROM (SELECT DISTINCT unnest([proprietaire, locataire, creancier_hypotheque, personne_saisissante]) AS name
          FROM registry_raw)
    WHERE plain <> ''
), dated_files AS (
    SELECT *
    FROM (SELECT *, regexp_extract(object_key, '([^/]+)_[0-9-]{10}\.csv$', 1) AS stem,
                 try_strptime(object_key[-14:-5], '%Y-%m-%d')::DATE AS key_date
          FROM landed_files)
    WHERE stem <> '' AND object_key = strftime(key_date, 'registry/year=%Y/month=%b/day=%d/') || stem
                                      || strftime(key_date, '_%Y-%m-%d.csv')
), jobs AS (
    SELECT delivery_id, received_at, event ->> 'detail-type' AS event_type,
           event ->> 'account' AS account, event ->> 'region' AS region,
           CASE WHEN regexp_full_match(event ->> 'time', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN try_strptime(event ->> 'time', '%Y-%m-%dT%H:%M:%SZ') END AS event_time,
           event ->> '$.detail.jobName' AS job_name, event ->> '$.detail.jobRunId' AS job_run_id,
           event ->> '$.detail.glueCatalogId' AS catalog_id, event ->> '$.detail.state' AS state,
           event ->> '$.detail.errorMessage' AS error_message
    FROM (SELECT *, try_cast(payload AS JSON) AS event FROM job_events)
    WHERE (event ->> 'source') = 'aws.glue'
)
