WITH proc AS (SELECT DISTINCT ON (procedure_id) * FROM procedures
  WHERE patient_id IS NOT NULL AND procedure_date IS NOT NULL AND procedure_date <= DATE '2024-12-15') SELECT * FROM proc
