WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM admissions) WHERE rn = 1
), silver AS (
  SELECT * FROM latest
  WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND admission_date <= DATE '2024-12-15'
), o AS (
  SELECT department, admission_date,
         admission_date - lag(discharge_date) OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id) AS gap
  FROM silver
)
SELECT CASE lower(regexp_replace(department, '^\s+|\s+$', '', 'g')) WHEN 'cardiology' THEN 'Cardiology'
            WHEN 'neurology' THEN 'Neurology' WHEN 'orthopedics' THEN 'Orthopedics' WHEN 'pediatrics' THEN 'Pediatrics'
            WHEN 'oncology' THEN 'Oncology' WHEN 'emergency' THEN 'Emergency' END AS department,
       date_trunc('month', admission_date)::DATE AS month, count(*) AS admissions,
       count(*) FILTER (WHERE gap BETWEEN 0 AND 30) AS readmissions,
       count(*) FILTER (WHERE gap BETWEEN 0 AND 30) / count(*) AS readmission_rate
FROM o GROUP BY ALL
