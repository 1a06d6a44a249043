WITH current_vitals AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM vitals) WHERE rn = 1
)
SELECT patient_id,
       CASE WHEN regexp_full_match(blood_pressure, '[0-9]+/[0-9]+') THEN TRY_CAST(split_part(blood_pressure, '/', 1) AS INTEGER) END AS systolic,
       CASE WHEN regexp_full_match(blood_pressure, '[0-9]+/[0-9]+') THEN TRY_CAST(split_part(blood_pressure, '/', 2) AS INTEGER) END AS diastolic,
       coalesce(regexp_full_match(blood_pressure, '[0-9]+/[0-9]+'), false) AS pressure_valid, heart_rate
FROM current_vitals
