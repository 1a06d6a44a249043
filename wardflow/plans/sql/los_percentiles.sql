WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM admissions) WHERE rn = 1
), silver AS (
  SELECT *, CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay
  FROM latest
  WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND admission_date <= DATE '2024-12-15'
), s AS (SELECT department, length_of_stay AS v FROM silver WHERE length_of_stay IS NOT NULL),
r AS (SELECT department, v, row_number() OVER (PARTITION BY department ORDER BY v) AS rk,
             count(*) OVER (PARTITION BY department) AS n FROM s),
d AS (SELECT DISTINCT department FROM silver)
SELECT d.department, coalesce(max(r.n), 0) AS n_stays,
       CAST(min(CASE WHEN r.rk >= ceil(0.5 * r.n) THEN r.v END) AS INTEGER) AS p50_stay,
       CAST(min(CASE WHEN r.rk >= ceil(9 * r.n / 10.0) THEN r.v END) AS INTEGER) AS p90_stay
FROM d LEFT JOIN r ON d.department IS NOT DISTINCT FROM r.department GROUP BY d.department
