SELECT
    patient_id,
    age::DOUBLE AS age,
    (CASE lower(trim(gender, E' \t\r\n')) WHEN 'male' THEN 0 WHEN 'female' THEN 1 END)::DOUBLE AS gender,
    time_in_hospital::DOUBLE AS time_in_hospital,
    num_lab_procedures::DOUBLE AS num_lab_procedures,
    num_medications::DOUBLE AS num_medications,
    number_diagnoses::DOUBLE AS number_diagnoses,
    num_procedures::DOUBLE AS num_procedures,
    admission_type_id::DOUBLE AS admission_type_id,
    discharge_disposition_id::DOUBLE AS discharge_disposition_id,
    num_lab_procedures / nullif(time_in_hospital, 0) AS lab_per_day,
    (CASE WHEN age > 0 AND age <= 100 THEN (age > 30)::INT + (age > 50)::INT + (age > 70)::INT END)::DOUBLE
        AS age_group,
    list_filter([
        CASE WHEN race > min(race) OVER () THEN 'race_' || race END,
        CASE WHEN a1cresult > min(a1cresult) OVER () THEN 'a1cresult_' || a1cresult END,
        CASE WHEN insulin > min(insulin) OVER () THEN 'insulin_' || insulin END,
        CASE WHEN med_change > min(med_change) OVER () THEN 'med_change_' || med_change END
    ], lambda name: name IS NOT NULL) AS indicators,
    readmitted
FROM encounters
