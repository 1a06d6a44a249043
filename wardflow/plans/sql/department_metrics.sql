WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM admissions) WHERE rn = 1
), silver AS (
  SELECT *, CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay
  FROM latest
  WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND admission_date <= DATE '2024-12-15'
), monthly AS (
  SELECT department, CAST(year(admission_date) AS INTEGER) AS admission_year,
         CAST(month(admission_date) AS INTEGER) AS admission_month,
         count(*) AS total_admissions, avg(length_of_stay) AS avg_length_of_stay,
         sum(CAST(total_charges AS DECIMAL(18,2))) AS rev, count(DISTINCT patient_id) AS unique_patients
  FROM silver GROUP BY ALL)
SELECT department, admission_year, admission_month, total_admissions, avg_length_of_stay,
       CAST(rev AS DOUBLE) AS total_revenue, unique_patients,
       CAST(sum(rev) OVER (PARTITION BY department ORDER BY admission_year, admission_month
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total_revenue,
       lag(total_admissions) OVER (PARTITION BY department ORDER BY admission_year, admission_month)
         AS prev_month_admissions
FROM monthly
