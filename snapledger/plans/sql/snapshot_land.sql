SELECT nullif(COLUMNS(*), '')
FROM (SELECT registry_raw.* FROM registry_raw JOIN calendar USING (year, month, day)
      WHERE next_date IS NOT NULL OR immatriculation <> '')
