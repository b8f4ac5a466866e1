WITH checks (table_name, row_id, finding) AS (
    SELECT 'patients', patient_id, unnest([
        CASE WHEN age IS NULL THEN 'age not_null' WHEN age NOT BETWEEN 0 AND 120 THEN 'age range' END,
        CASE WHEN gender IS NULL THEN 'gender not_null' WHEN gender NOT IN ('M', 'F') THEN 'gender allowed' END,
        CASE WHEN insurance_type IS NULL THEN 'insurance_type not_null'
             WHEN insurance_type NOT IN ('Medicare', 'Medicaid', 'Private', 'Uninsured')
             THEN 'insurance_type allowed' END
    ]) FROM patients
    UNION ALL
    SELECT 'admissions', admission_id, unnest([
        CASE WHEN patient_id IS NULL THEN 'patient_id not_null' END,
        CASE WHEN admission_date IS NULL THEN 'admission_date not_null' END,
        CASE WHEN discharge_date IS NULL THEN 'discharge_date not_null'
             WHEN discharge_date < admission_date THEN 'discharge_date date_order' END,
        CASE WHEN length_of_stay IS NULL THEN 'length_of_stay not_null'
             WHEN length_of_stay < 1 THEN 'length_of_stay range' END,
        CASE WHEN admission_type IS NULL THEN 'admission_type not_null'
             WHEN admission_type NOT IN ('Emergency', 'Elective', 'Urgent') THEN 'admission_type allowed' END,
        CASE WHEN discharge_disposition IS NULL THEN 'discharge_disposition not_null'
             WHEN discharge_disposition NOT IN ('Home', 'SNF', 'Rehab', 'Transfer', 'Deceased')
             THEN 'discharge_disposition allowed' END
    ]) FROM admissions
    UNION ALL
    SELECT 'diagnoses', diagnosis_id, unnest([
        CASE WHEN admission_id IS NULL THEN 'admission_id not_null' END,
        CASE WHEN icd_code IS NULL THEN 'icd_code not_null' END,
        CASE WHEN diagnosis_description IS NULL THEN 'diagnosis_description not_null' END
    ]) FROM diagnoses
    UNION ALL
    SELECT 'lab_results', lab_id, unnest([
        CASE WHEN admission_id IS NULL THEN 'admission_id not_null' END,
        CASE WHEN test_name IS NULL THEN 'test_name not_null' END,
        CASE WHEN test_value IS NULL OR isnan(test_value) THEN 'test_value not_null' END,
        CASE WHEN test_unit IS NULL THEN 'test_unit not_null' END,
        CASE WHEN test_date IS NULL THEN 'test_date not_null' END,
        CASE WHEN abnormal_flag NOT IN ('L', 'H', 'N') THEN 'abnormal_flag allowed' END
    ]) FROM lab_results
    UNION ALL
    SELECT 'medications', medication_id, unnest([
        CASE WHEN admission_id IS NULL THEN 'admission_id not_null' END,
        CASE WHEN medication_name IS NULL THEN 'medication_name not_null' END,
        CASE WHEN dosage IS NULL THEN 'dosage not_null' END,
        CASE WHEN frequency IS NULL THEN 'frequency not_null'
             WHEN frequency NOT IN ('Daily', 'BID', 'TID', 'QID', 'PRN') THEN 'frequency allowed' END
    ]) FROM medications
    UNION ALL
    SELECT 'stay_procedures', procedure_id, unnest([
        CASE WHEN admission_id IS NULL THEN 'admission_id not_null' END,
        CASE WHEN procedure_code IS NULL THEN 'procedure_code not_null' END,
        CASE WHEN procedure_description IS NULL THEN 'procedure_description not_null' END,
        CASE WHEN procedure_date IS NULL THEN 'procedure_date not_null' END
    ]) FROM stay_procedures
    UNION ALL
    SELECT 'readmissions', readmission_id, unnest([
        CASE WHEN original_admission_id IS NULL THEN 'original_admission_id not_null' END,
        CASE WHEN readmission_date IS NULL THEN 'readmission_date not_null' END,
        CASE WHEN days_between IS NULL THEN 'days_between not_null'
             WHEN days_between NOT BETWEEN 1 AND 30 THEN 'days_between range' END
    ]) FROM readmissions
)
SELECT DISTINCT table_name, row_id, split_part(finding, ' ', 1) AS column_name, split_part(finding, ' ', 2) AS rule
FROM checks
WHERE finding IS NOT NULL
