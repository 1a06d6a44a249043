WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM admissions) WHERE rn = 1
), silver AS (
  SELECT *, CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay
  FROM latest
  WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND admission_date <= DATE '2024-12-15'
), m AS (
  SELECT department, CAST(year(admission_date) AS INTEGER) AS year, CAST(month(admission_date) AS INTEGER) AS month,
         CAST(sum(CAST(total_charges AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue FROM silver GROUP BY ALL)
SELECT a.department, a.year, a.month, a.revenue, b.revenue AS prev_year_revenue,
       CAST(a.revenue - b.revenue AS DECIMAL(18,2)) AS change
FROM m a LEFT JOIN m b ON a.department IS NOT DISTINCT FROM b.department AND a.month = b.month AND b.year = a.year - 1
