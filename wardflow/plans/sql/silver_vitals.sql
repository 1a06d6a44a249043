SELECT *, CASE WHEN age IS NULL THEN NULL
            WHEN chronic_conditions IS NULL THEN (CASE WHEN age > 50 AND age <= 65 THEN 'MEDIUM' END)
            WHEN age > 65 AND len(chronic_conditions) > 2 THEN 'HIGH'
            WHEN age > 50 OR len(chronic_conditions) > 1 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level FROM vitals
