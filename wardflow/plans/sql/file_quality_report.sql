WITH firstseen AS (SELECT admission_id, min(landed_at) AS f FROM admissions GROUP BY ALL),
pairs AS (SELECT DISTINCT admission_id, source_file, landed_at FROM admissions),
resent AS (SELECT source_file, count(*) FILTER (WHERE f < landed_at) AS resent FROM pairs JOIN firstseen USING (admission_id) GROUP BY ALL)
SELECT source_file, max(landed_at) AS landed_at, count(*) AS rows, count(DISTINCT admission_id) AS distinct_admissions,
       count(*) - count(DISTINCT admission_id) AS repeated_rows,
       count(*) FILTER (WHERE patient_id IS NULL) AS null_patient,
       count(*) FILTER (WHERE admission_date IS NULL OR admission_date > DATE '2024-12-15') AS null_or_future_date,
       count(*) FILTER (WHERE discharge_date < admission_date) AS negative_stay,
       count(*) FILTER (WHERE admission_date < CAST(timezone('UTC', landed_at) AS DATE) - 30) AS late_rows,
       any_value(r.resent) AS resent
FROM admissions LEFT JOIN resent r USING (source_file) GROUP BY source_file
