WITH bill AS (SELECT DISTINCT ON (billing_id) * FROM billing
  WHERE patient_id IS NOT NULL AND billing_date IS NOT NULL AND billing_date <= DATE '2024-12-15')
SELECT billing_date, department, count(*) AS lines,
       CAST(sum(CAST(amount_billed AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount_billed,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT patient_id) AS patients
FROM bill GROUP BY ALL
