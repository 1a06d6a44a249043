WITH v AS (SELECT DISTINCT ON (patient_id, source_file) * FROM vitals)
SELECT patient_id, patient_name, age, chronic_conditions, blood_pressure, heart_rate, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY patient_id ORDER BY landed_at, source_file) AS valid_to,
       lead(landed_at) OVER (PARTITION BY patient_id ORDER BY landed_at, source_file) IS NULL AS is_current
FROM v
