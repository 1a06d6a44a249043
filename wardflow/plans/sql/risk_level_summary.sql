WITH current_vitals AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM vitals) WHERE rn = 1
)
SELECT CASE WHEN age IS NULL THEN NULL
            WHEN chronic_conditions IS NULL THEN (CASE WHEN age > 50 AND age <= 65 THEN 'MEDIUM' END)
            WHEN age > 65 AND len(chronic_conditions) > 2 THEN 'HIGH'
            WHEN age > 50 OR len(chronic_conditions) > 1 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level, count(*) AS patients, avg(age) AS avg_age,
       avg(CASE WHEN chronic_conditions IS NOT NULL THEN len(chronic_conditions) END) AS avg_conditions
FROM current_vitals GROUP BY ALL
