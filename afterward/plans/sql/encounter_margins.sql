SELECT
    model_name, patient_id, readmitted,
    sum(weight * coalesce(CASE feature
        WHEN 'intercept' THEN 1
        WHEN 'age' THEN age
        WHEN 'time_in_hospital' THEN time_in_hospital
        WHEN 'num_lab_procedures' THEN num_lab_procedures
        WHEN 'num_medications' THEN num_medications
        WHEN 'number_diagnoses' THEN number_diagnoses
        WHEN 'num_procedures' THEN num_procedures
        WHEN 'admission_type_id' THEN admission_type_id
        WHEN 'discharge_disposition_id' THEN discharge_disposition_id
        WHEN 'gender_' || gender THEN 1
        WHEN 'race_' || race THEN 1
        WHEN 'a1cresult_' || a1cresult THEN 1
        WHEN 'insulin_' || insulin THEN 1
        WHEN 'med_change_' || med_change THEN 1
    END, 0)::BIGINT) AS margin,
    1 / (1 + exp(-margin::DOUBLE)) AS probability
FROM encounters, model_weights
WHERE readmitted IN (0, 1)
GROUP BY model_name, patient_id, readmitted
