SELECT *
FROM (SELECT immatriculation AS registration, unnest(['seizure', 'mortgage']) AS kind,
             unnest([personne_saisissante, creancier_hypotheque]) AS party
      FROM registry_raw
      EXCEPT
      SELECT registration, unnest(['seizure', 'mortgage']), unnest([seizing_entity, creditor]) FROM stored_first_seen)
WHERE registration <> '' AND party <> ''
