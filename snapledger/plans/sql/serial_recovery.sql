WITH sources AS (
    SELECT immatriculation, constructeur, modele, count(*) AS candidates, min(numero_serie) AS candidate,
           try_cast(regexp_extract(numero_serie, '^[\s\x0b]*([+-]?\d+)[\s\x0b]*$', 1) AS INT)::VARCHAR AS converted
    FROM (SELECT DISTINCT immatriculation, constructeur, modele, numero_serie FROM registry_raw)
    WHERE immatriculation <> ''
    GROUP BY ALL
), stored AS (
    SELECT 'history' AS target, * FROM stored_history UNION ALL SELECT 'first_seen', * FROM stored_first_seen
)
SELECT stored.* REPLACE (if(candidates = 1, candidate, serial_number) AS serial_number),
       stored.serial_number AS old_serial,
       CASE WHEN candidates IS NULL THEN 'no_source' WHEN candidates > 1 THEN 'ambiguous'
            WHEN candidate IS NOT DISTINCT FROM stored.serial_number THEN 'confirmed' ELSE 'recovered' END AS outcome
FROM stored
LEFT JOIN sources
  ON immatriculation = registration AND constructeur IS NOT DISTINCT FROM manufacturer
 AND modele IS NOT DISTINCT FROM type_aircraft AND converted IS NOT DISTINCT FROM serial_number
