WITH proc AS (SELECT DISTINCT ON (procedure_id) * FROM procedures
  WHERE patient_id IS NOT NULL AND procedure_date IS NOT NULL AND procedure_date <= DATE '2024-12-15')
SELECT department, procedure_name, CAST(year(procedure_date) AS INTEGER) AS year,
       CAST(month(procedure_date) AS INTEGER) AS month, count(*) AS procedures,
       CAST(sum(CAST(cost AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_cost, count(DISTINCT patient_id) AS patients
FROM proc GROUP BY ALL
