SELECT 'diagnoses' AS table_name, min(diagnosis_id) AS row_id, admission_id, count(*) - 1 AS duplicates_removed
FROM diagnoses GROUP BY admission_id, icd_code
UNION ALL
SELECT 'medications', min(medication_id), admission_id, count(*) - 1
FROM medications GROUP BY admission_id, medication_name, dosage
UNION ALL
SELECT 'stay_procedures', min(procedure_id), admission_id, count(*) - 1
FROM stay_procedures GROUP BY admission_id, procedure_code, procedure_date
