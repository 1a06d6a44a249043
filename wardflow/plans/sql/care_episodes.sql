WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM admissions) WHERE rn = 1
), silver AS (
  SELECT *, CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay
  FROM latest
  WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND admission_date <= DATE '2024-12-15'
), o AS (
  SELECT *, max(discharge_date) OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM silver),
b AS (SELECT *, CASE WHEN mx IS NULL OR admission_date > mx + 1 THEN 1 ELSE 0 END AS s FROM o),
n AS (SELECT *, sum(s) OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id ROWS UNBOUNDED PRECEDING) AS eid FROM b)
SELECT patient_id, CAST(eid AS INTEGER) AS episode, min(admission_date) AS episode_start, max(discharge_date) AS episode_end, count(*) AS admissions,
       coalesce(list_sort(list(DISTINCT department) FILTER (WHERE department IS NOT NULL)), []) AS departments,
       CAST(sum(CAST(total_charges AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS charges
FROM n GROUP BY patient_id, eid
