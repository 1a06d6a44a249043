WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM admissions) WHERE rn = 1
), silver AS (
  SELECT *, CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay
  FROM latest
  WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND admission_date <= DATE '2024-12-15'
), o AS (
  SELECT admission_id, patient_id, admission_date,
         lag(admission_id) OVER w AS prev_admission_id, lag(discharge_date) OVER w AS prev_discharge
  FROM silver WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date, admission_id))
SELECT admission_id, patient_id, prev_admission_id,
       CAST(admission_date - prev_discharge AS INTEGER) AS days_since_discharge,
       coalesce(admission_date - prev_discharge BETWEEN 0 AND 30, false) AS is_readmission
FROM o
