WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM admissions) WHERE rn = 1
), silver AS (
  SELECT *, CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay
  FROM latest
  WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND admission_date <= DATE '2024-12-15'
), current_vitals AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM vitals) WHERE rn = 1
), bands AS (
  SELECT patient_id, CASE WHEN age IS NULL THEN NULL
            WHEN chronic_conditions IS NULL THEN (CASE WHEN age > 50 AND age <= 65 THEN 'MEDIUM' END)
            WHEN age > 65 AND len(chronic_conditions) > 2 THEN 'HIGH'
            WHEN age > 50 OR len(chronic_conditions) > 1 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level FROM current_vitals)
SELECT s.department, b.risk_level, count(*) AS admissions, count(DISTINCT s.patient_id) AS patients
FROM silver s LEFT JOIN bands b ON s.patient_id = b.patient_id GROUP BY ALL
