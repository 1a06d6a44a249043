SELECT department AS raw_department,
       CASE lower(regexp_replace(department, '^\s+|\s+$', '', 'g')) WHEN 'cardiology' THEN 'Cardiology' WHEN 'neurology' THEN 'Neurology'
            WHEN 'orthopedics' THEN 'Orthopedics' WHEN 'pediatrics' THEN 'Pediatrics'
            WHEN 'oncology' THEN 'Oncology' WHEN 'emergency' THEN 'Emergency' END AS canonical_department,
       count(*) AS rows
FROM admissions WHERE department IS NOT NULL GROUP BY department
