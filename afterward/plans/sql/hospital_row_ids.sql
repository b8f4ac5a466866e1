SELECT 'patients' AS table_name, 'patient_id' AS column_name, patient_id AS row_id FROM patients
UNION ALL SELECT 'admissions', 'admission_id', admission_id FROM admissions
UNION ALL SELECT 'diagnoses', 'diagnosis_id', diagnosis_id FROM diagnoses
UNION ALL SELECT 'lab_results', 'lab_id', lab_id FROM lab_results
UNION ALL SELECT 'medications', 'medication_id', medication_id FROM medications
UNION ALL SELECT 'stay_procedures', 'procedure_id', procedure_id FROM stay_procedures
UNION ALL SELECT 'readmissions', 'readmission_id', readmission_id FROM readmissions
