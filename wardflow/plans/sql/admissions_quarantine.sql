WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at, source_file) AS rn
    FROM admissions) WHERE rn = 1)
SELECT * FROM (
  SELECT *, list_filter([CASE WHEN admission_date IS NULL OR admission_date > DATE '2024-12-15' THEN 'valid_dates' END,
                         CASE WHEN patient_id IS NULL THEN 'valid_patient_id' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM firsts) WHERE len(failed_rules) > 0
