WITH current_vitals AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM vitals) WHERE rn = 1
) SELECT * FROM current_vitals
