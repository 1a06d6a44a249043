WITH months AS (
  SELECT CAST(unnest(generate_series(
    (SELECT date_trunc('month', min(admission_date)) FROM admissions),
    (SELECT date_trunc('month', max(landed_at AT TIME ZONE 'UTC')) FROM admissions), INTERVAL 1 MONTH)) AS DATE) AS known_month
), known AS (
  SELECT known_month, a.*, row_number() OVER (PARTITION BY known_month, admission_id
                                              ORDER BY landed_at DESC, source_file DESC) AS rn
  FROM months JOIN admissions a ON date_trunc('month', landed_at AT TIME ZONE 'UTC') <= known_month
)
SELECT CAST(date_trunc('month', admission_date) AS DATE) AS admission_month, known_month, count(*) AS admissions,
       CAST(sum(CAST(total_charges AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS revenue
FROM known
WHERE rn = 1 AND patient_id IS NOT NULL AND date_trunc('month', admission_date) <= known_month
GROUP BY ALL
