WITH v AS (SELECT DISTINCT ON (admission_id, source_file) * FROM admissions),
o AS (SELECT *, row_number() OVER w AS version,
             lag(patient_id) OVER w AS p_patient_id, lag(department) OVER w AS p_department,
             lag(admission_date) OVER w AS p_admission_date, lag(discharge_date) OVER w AS p_discharge_date,
             lag(total_charges) OVER w AS p_total_charges, lag(admit_source) OVER w AS p_admit_source
      FROM v WINDOW w AS (PARTITION BY admission_id ORDER BY landed_at, source_file))
SELECT admission_id, source_file, landed_at, CAST(version AS INTEGER) AS version,
       list_filter([CASE WHEN admission_date IS DISTINCT FROM p_admission_date THEN 'admission_date' END,
                    CASE WHEN admit_source IS DISTINCT FROM p_admit_source THEN 'admit_source' END,
                    CASE WHEN department IS DISTINCT FROM p_department THEN 'department' END,
                    CASE WHEN discharge_date IS DISTINCT FROM p_discharge_date THEN 'discharge_date' END,
                    CASE WHEN patient_id IS DISTINCT FROM p_patient_id THEN 'patient_id' END,
                    CASE WHEN total_charges IS DISTINCT FROM p_total_charges THEN 'total_charges' END],
                   lambda x: x IS NOT NULL) AS changed_columns
FROM o WHERE version >= 2
