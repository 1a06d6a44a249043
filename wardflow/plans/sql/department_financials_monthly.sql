WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM admissions) WHERE rn = 1
), silver AS (
  SELECT *, CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay
  FROM latest
  WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND admission_date <= DATE '2024-12-15'
), bill AS (SELECT DISTINCT ON (billing_id) * FROM billing
  WHERE patient_id IS NOT NULL AND billing_date IS NOT NULL AND billing_date <= DATE '2024-12-15'), proc AS (SELECT DISTINCT ON (procedure_id) * FROM procedures
  WHERE patient_id IS NOT NULL AND procedure_date IS NOT NULL AND procedure_date <= DATE '2024-12-15'),
a AS (SELECT department, date_trunc('month', admission_date)::DATE AS month, count(*) AS n,
             sum(CAST(total_charges AS DECIMAL(18,2))) AS m FROM silver GROUP BY ALL),
b AS (SELECT department, date_trunc('month', billing_date)::DATE AS month, count(*) AS n,
             sum(CAST(amount_billed AS DECIMAL(18,2))) AS m FROM bill GROUP BY ALL),
p AS (SELECT department, date_trunc('month', procedure_date)::DATE AS month, count(*) AS n,
             sum(CAST(cost AS DECIMAL(18,2))) AS m FROM proc GROUP BY ALL),
k AS (SELECT department, month FROM a UNION SELECT department, month FROM b UNION SELECT department, month FROM p)
SELECT k.department, k.month, coalesce(a.n, 0) AS admissions, CAST(a.m AS DECIMAL(18,2)) AS admission_charges,
       coalesce(b.n, 0) AS bills, CAST(b.m AS DECIMAL(18,2)) AS amount_billed,
       coalesce(p.n, 0) AS procedures, CAST(p.m AS DECIMAL(18,2)) AS procedure_cost
FROM k
LEFT JOIN a ON k.department IS NOT DISTINCT FROM a.department AND k.month = a.month
LEFT JOIN b ON k.department IS NOT DISTINCT FROM b.department AND k.month = b.month
LEFT JOIN p ON k.department IS NOT DISTINCT FROM p.department AND k.month = p.month
