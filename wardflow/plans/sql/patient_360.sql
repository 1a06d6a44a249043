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
a AS (SELECT patient_id, count(*) AS n, sum(CAST(total_charges AS DECIMAL(18,2))) AS m, max(admission_date) AS d FROM silver GROUP BY ALL),
b AS (SELECT patient_id, count(*) AS n, sum(CAST(amount_billed AS DECIMAL(18,2))) AS m, max(billing_date) AS d FROM bill GROUP BY ALL),
p AS (SELECT patient_id, count(*) AS n, sum(CAST(cost AS DECIMAL(18,2))) AS m, max(procedure_date) AS d FROM proc GROUP BY ALL),
k AS (SELECT patient_id FROM a UNION SELECT patient_id FROM b UNION SELECT patient_id FROM p)
SELECT k.patient_id, coalesce(a.n, 0) AS admissions, CAST(a.m AS DECIMAL(18,2)) AS admission_charges,
       coalesce(b.n, 0) AS bills, CAST(b.m AS DECIMAL(18,2)) AS amount_billed,
       coalesce(p.n, 0) AS procedures, CAST(p.m AS DECIMAL(18,2)) AS procedure_cost,
       greatest(a.d, b.d, p.d) AS last_activity_date
FROM k LEFT JOIN a USING (patient_id) LEFT JOIN b USING (patient_id) LEFT JOIN p USING (patient_id)
