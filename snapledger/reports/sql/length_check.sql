SELECT year, month, day, registration, column_name, length(value)::INTEGER AS value_length,
       if(replace(value[256:], ' ', '') = '', 'cut', 'reject') AS action
FROM (SELECT *, immatriculation AS registration FROM registry_raw)
     UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (year, month, day, registration))))
WHERE length(value) > 255
