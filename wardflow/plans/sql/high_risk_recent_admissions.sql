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
), high AS (
  SELECT patient_id, age FROM current_vitals WHERE (CASE WHEN age IS NULL THEN NULL
            WHEN chronic_conditions IS NULL THEN (CASE WHEN age > 50 AND age <= 65 THEN 'MEDIUM' END)
            WHEN age > 65 AND len(chronic_conditions) > 2 THEN 'HIGH'
            WHEN age > 50 OR len(chronic_conditions) > 1 THEN 'MEDIUM'
            ELSE 'LOW' END) = 'HIGH')
SELECT h.patient_id, h.age, count(*) AS recent_admissions, max(s.admission_date) AS last_admission_date,
       CAST(sum(CAST(s.total_charges AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS recent_charges
FROM high h JOIN silver s ON s.patient_id = h.patient_id
WHERE s.admission_date BETWEEN DATE '2024-12-15' - INTERVAL 90 DAY AND DATE '2024-12-15'
GROUP BY ALL
