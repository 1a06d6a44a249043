WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM admissions) WHERE rn = 1
), silver AS (
  SELECT *, CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay
  FROM latest
  WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND admission_date <= DATE '2024-12-15'
), k AS (SELECT patient_id, count(*) AS n FROM silver GROUP BY patient_id)
SELECT n AS admissions_per_patient, count(*) AS patients, count(*) / sum(count(*)) OVER () AS share
FROM k GROUP BY n
