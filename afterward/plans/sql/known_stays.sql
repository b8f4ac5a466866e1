SELECT
    admission_id, patient_id, age, gender, insurance_type,
    admissions.* EXCLUDE (admission_id, patient_id, created_date)
FROM admissions JOIN patients USING (patient_id)
