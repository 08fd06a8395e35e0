SELECT numero_serie, serial_number,
       CASE WHEN serial_number IS NULL THEN 'lost' WHEN serial_number = numero_serie THEN 'kept'
            ELSE 'changed' END AS effect,
       row_count,
       if(serial_number IS NULL, NULL, count(*) OVER (PARTITION BY serial_number)) AS spellings
FROM (SELECT numero_serie, count(*) AS row_count,
             try_cast(regexp_extract(numero_serie, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)::TEXT AS serial_number
      FROM registry_raw WHERE numero_serie IS NOT NULL GROUP BY numero_serie)
