WITH dangling AS (
    SELECT table_name, column_name, parent_id FROM ${stay_links} ANTI JOIN admissions ON parent_id = admission_id
    UNION ALL
    SELECT 'admissions', 'patient_id', patient_id FROM admissions ANTI JOIN patients USING (patient_id)
    UNION ALL
    SELECT 'readmissions', 'readmission_admission_id', readmission_admission_id
    FROM readmissions ANTI JOIN admissions ON readmission_admission_id = admission_id
)
SELECT table_name, column_name, row_id AS key_value, 'duplicate' AS problem, count(*) AS row_count
FROM ${hospital_row_ids} GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT table_name, column_name, parent_id, 'dangling', count(*) FROM dangling WHERE parent_id IS NOT NULL GROUP BY ALL
