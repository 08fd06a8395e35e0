SELECT record.* FROM accepted_records JOIN calendar USING (year, month, day) WHERE next_date IS NULL
