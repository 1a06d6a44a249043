WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM admissions) WHERE rn = 1
), silver AS (
  SELECT admission_id, patient_id, admission_date, discharge_date, total_charges
  FROM latest
  WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND admission_date <= DATE '2024-12-15'
), lines AS (
  SELECT DISTINCT ON (billing_id) 'bill' AS kind, billing_id AS line_id, patient_id, billing_date AS day, amount_billed AS amount
  FROM billing WHERE patient_id IS NOT NULL AND billing_date <= DATE '2024-12-15'
  UNION ALL
  SELECT DISTINCT ON (procedure_id) 'procedure', procedure_id, patient_id, procedure_date, cost
  FROM procedures WHERE patient_id IS NOT NULL AND procedure_date <= DATE '2024-12-15'
), held AS (
  SELECT kind, line_id, any_value(amount) AS amount, max({'began': admission_date, 'id': admission_id}).id AS admission_id
  FROM lines JOIN silver USING (patient_id)
  WHERE day >= admission_date AND (discharge_date IS NULL OR day <= discharge_date)
  GROUP BY kind, line_id
), costs AS (
  SELECT admission_id, count(*) FILTER (WHERE kind = 'bill') AS bills,
         CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE kind = 'bill') AS DECIMAL(18,2)) AS amount_billed,
         count(*) FILTER (WHERE kind = 'procedure') AS procedures,
         CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE kind = 'procedure') AS DECIMAL(18,2)) AS procedure_cost
  FROM held GROUP BY admission_id
)
SELECT admission_id, patient_id, total_charges, coalesce(bills, 0) AS bills, amount_billed,
       coalesce(procedures, 0) AS procedures, procedure_cost
FROM silver LEFT JOIN costs USING (admission_id)
