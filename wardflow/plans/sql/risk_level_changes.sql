WITH v AS (SELECT DISTINCT ON (patient_id, source_file) *, CASE WHEN age IS NULL THEN NULL
            WHEN chronic_conditions IS NULL THEN (CASE WHEN age > 50 AND age <= 65 THEN 'MEDIUM' END)
            WHEN age > 65 AND len(chronic_conditions) > 2 THEN 'HIGH'
            WHEN age > 50 OR len(chronic_conditions) > 1 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level FROM vitals),
p AS (SELECT patient_id, count(*) AS versions,
             arg_min(risk_level, (landed_at, source_file)) AS first_risk, arg_max(risk_level, (landed_at, source_file)) AS latest_risk,
             arg_min(age, (landed_at, source_file)) AS first_age, arg_max(age, (landed_at, source_file)) AS latest_age
      FROM v GROUP BY patient_id)
SELECT patient_id, first_risk, latest_risk, first_age, latest_age, versions FROM p
WHERE versions >= 2 AND first_risk IS DISTINCT FROM latest_risk
