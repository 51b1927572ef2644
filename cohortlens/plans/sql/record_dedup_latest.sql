SELECT * FROM cohort_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
