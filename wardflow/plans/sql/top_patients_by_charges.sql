WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM admissions) WHERE rn = 1
), silver AS (
  SELECT *, CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay
  FROM latest
  WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND admission_date <= DATE '2024-12-15'
), p AS (
  SELECT patient_id, CAST(sum(CAST(total_charges AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS lifetime_charges,
         count(*) AS admissions FROM silver GROUP BY patient_id)
SELECT CAST(row_number() OVER (ORDER BY lifetime_charges DESC, patient_id) AS INTEGER) AS rank, patient_id,
       lifetime_charges, admissions
FROM p WHERE lifetime_charges IS NOT NULL ORDER BY rank LIMIT 100
