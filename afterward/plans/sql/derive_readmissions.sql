SELECT
    stay.admission_id AS original_admission_id,
    patient_id,
    later.admission_id AS readmission_admission_id,
    later.admission_date AS readmission_date,
    (later.admission_date - stay.discharge_date)::INT AS days_between
FROM admissions stay JOIN admissions later USING (patient_id)
WHERE later.admission_id <> stay.admission_id AND days_between BETWEEN 1 AND 30
QUALIFY row_number() OVER (PARTITION BY stay.admission_id ORDER BY later.admission_date, later.admission_id) = 1
