WITH silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn FROM admissions)
  WHERE rn = 1 AND patient_id IS NOT NULL AND admission_date <= DATE '2024-12-15'
), went AS (
  SELECT admission_id, disposition FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn FROM discharges)
  WHERE rn = 1
), events AS (
  SELECT patient_id, admission_date AS event_date, 0 AS rank, 'admission' AS event_type, admission_id AS record_id, department,
         admit_source AS detail, total_charges AS amount FROM silver
  UNION ALL
  SELECT DISTINCT ON (procedure_id) patient_id, procedure_date, 1, 'procedure', procedure_id, department, procedure_name, cost
  FROM procedures WHERE patient_id IS NOT NULL AND procedure_date <= DATE '2024-12-15'
  UNION ALL
  SELECT DISTINCT ON (billing_id) patient_id, billing_date, 2, 'bill', billing_id, department, NULL, amount_billed
  FROM billing WHERE patient_id IS NOT NULL AND billing_date <= DATE '2024-12-15'
  UNION ALL
  SELECT patient_id, discharge_date, 3, 'discharge', admission_id, department, disposition, NULL
  FROM silver LEFT JOIN went USING (admission_id) WHERE discharge_date <= DATE '2024-12-15'
)
SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY event_date, rank, record_id) AS event_no, event_date,
       event_type, record_id, department, detail, amount
FROM events
