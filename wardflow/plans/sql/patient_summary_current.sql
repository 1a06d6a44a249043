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
)
SELECT v.patient_id, v.patient_name, v.age, CASE WHEN v.age IS NULL THEN NULL
            WHEN v.chronic_conditions IS NULL THEN (CASE WHEN v.age > 50 AND v.age <= 65 THEN 'MEDIUM' END)
            WHEN v.age > 65 AND len(v.chronic_conditions) > 2 THEN 'HIGH'
            WHEN v.age > 50 OR len(v.chronic_conditions) > 1 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level,
       count(*) AS total_admissions, CAST(sum(CAST(s.total_charges AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS lifetime_charges,
       avg(s.length_of_stay) AS avg_length_of_stay, max(s.admission_date) AS last_admission_date
FROM silver s JOIN current_vitals v ON s.patient_id = v.patient_id
GROUP BY ALL
