SELECT date_trunc('month', CAST(timezone('UTC', landed_at) AS DATE))::DATE AS landed_month, count(*) AS rows,
       count(*) FILTER (WHERE admission_date < CAST(timezone('UTC', landed_at) AS DATE) - 30) AS late,
       count(*) FILTER (WHERE admission_date > CAST(timezone('UTC', landed_at) AS DATE)) AS ahead,
       count(*) FILTER (WHERE admission_date IS NULL) AS no_date
FROM admissions GROUP BY ALL
