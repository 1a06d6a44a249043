WITH bill AS (SELECT DISTINCT ON (billing_id) * FROM billing
  WHERE patient_id IS NOT NULL AND billing_date IS NOT NULL AND billing_date <= DATE '2024-12-15') SELECT * FROM bill
