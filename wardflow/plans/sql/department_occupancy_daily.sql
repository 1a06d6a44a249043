WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM admissions) WHERE rn = 1
), silver AS (
  SELECT *, CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay
  FROM latest
  WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND admission_date <= DATE '2024-12-15'
), days AS (
  SELECT department, patient_id, unnest(generate_series(greatest(admission_date, DATE '2023-01-01'),
         least(coalesce(discharge_date - 1, DATE '2024-12-15'), DATE '2024-12-15'), INTERVAL 1 DAY))::DATE AS d
  FROM silver WHERE greatest(admission_date, DATE '2023-01-01') <= least(coalesce(discharge_date - 1, DATE '2024-12-15'), DATE '2024-12-15')),
c AS (SELECT department, d, count(*) AS census, count(DISTINCT patient_id) AS patients FROM days GROUP BY ALL),
a AS (SELECT department, admission_date AS d, count(*) AS admitted FROM silver GROUP BY ALL)
SELECT c.department, c.d AS census_date, census, patients, coalesce(admitted, 0) AS admitted
FROM c LEFT JOIN a ON c.department IS NOT DISTINCT FROM a.department AND c.d = a.d
