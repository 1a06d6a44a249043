WITH silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn FROM admissions)
  WHERE rn = 1 AND patient_id IS NOT NULL AND admission_date <= DATE '2024-12-15'
), went AS (
  SELECT admission_id, disposition FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at DESC, source_file DESC) AS rn FROM discharges)
  WHERE rn = 1
), followed AS (
  SELECT s.admission_id, s.discharge_date,
         CASE WHEN lower(trim(s.department)) IN ('cardiology', 'neurology', 'orthopedics', 'pediatrics', 'oncology', 'emergency')
              THEN upper(left(trim(s.department), 1)) || lower(substr(trim(s.department), 2)) END AS department,
         (SELECT min(n.admission_date) FROM silver n WHERE n.patient_id = s.patient_id AND n.admission_date >= s.discharge_date
            AND (n.admission_date > s.admission_date OR n.admission_date = s.admission_date AND n.admission_id > s.admission_id)) AS back
  FROM silver s LEFT JOIN went USING (admission_id)
  WHERE s.discharge_date <= DATE '2024-12-15' AND s.patient_id <> 999999999
    AND coalesce(lower(trim(disposition)) NOT IN ('transfer', 'deceased'), true)
), days AS (
  SELECT department, CAST(day AS INTEGER) AS day,
         count(*) FILTER (WHERE DATE '2024-12-15' - discharge_date >= day AND (back IS NULL OR back - discharge_date >= day)) AS at_risk,
         count(*) FILTER (WHERE back - discharge_date = day) AS returned
  FROM followed, range(0, 91) AS d(day) GROUP BY ALL
)
SELECT department, day, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY department ORDER BY day) AS share_returned
FROM days WHERE at_risk > 0
