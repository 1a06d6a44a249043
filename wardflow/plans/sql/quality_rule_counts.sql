WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY landed_at, source_file) AS rn
    FROM admissions) WHERE rn = 1), f AS (
  SELECT patient_id IS NULL AS bad_p,
         (admission_date IS NULL OR admission_date > DATE '2024-12-15') AS bad_d FROM firsts),
t AS (SELECT count(*) AS c, count(*) FILTER (WHERE bad_p) AS fp, count(*) FILTER (WHERE bad_d) AS fd,
             count(*) FILTER (WHERE bad_p OR bad_d) AS fa FROM f)
SELECT 'valid_patient_id' AS rule_name, c AS checked_rows, fp AS failed_rows, c - fp AS passed_rows FROM t
UNION ALL SELECT 'valid_dates', c, fd, c - fd FROM t
UNION ALL SELECT 'all_rules', c, fa, c - fa FROM t
