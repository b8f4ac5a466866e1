SELECT
    admission_id,
    (SELECT count(*) FROM diagnoses WHERE admission_id = stay.admission_id) AS diagnosis_count,
    (SELECT count(*) FROM diagnoses WHERE admission_id = stay.admission_id AND primary_diagnosis)
        AS primary_diagnosis_count,
    (SELECT count(*) FROM lab_results WHERE admission_id = stay.admission_id) AS lab_test_count,
    (SELECT count(*) FROM lab_results WHERE admission_id = stay.admission_id AND abnormal_flag IN ('L', 'H'))
        AS abnormal_lab_count,
    (SELECT count(*) FROM medications WHERE admission_id = stay.admission_id) AS medication_count,
    (SELECT count(*) FROM stay_procedures WHERE admission_id = stay.admission_id) AS procedure_count,
    (EXISTS (FROM readmissions WHERE original_admission_id = stay.admission_id))::INT AS readmission_30_day
FROM admissions stay
