SELECT 'diagnoses' AS table_name, diagnosis_id AS row_id, 'admission_id' AS column_name, admission_id AS parent_id
FROM diagnoses
UNION ALL SELECT 'lab_results', lab_id, 'admission_id', admission_id FROM lab_results
UNION ALL SELECT 'medications', medication_id, 'admission_id', admission_id FROM medications
UNION ALL SELECT 'stay_procedures', procedure_id, 'admission_id', admission_id FROM stay_procedures
UNION ALL SELECT 'readmissions', readmission_id, 'original_admission_id', original_admission_id FROM readmissions
