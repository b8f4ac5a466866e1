SELECT
    admission_id, patient_id, age,
    ['Young', 'Middle', 'Senior', 'Elderly'][coalesce(1 + (age >= 30)::INT + (age >= 50)::INT + (age >= 70)::INT, 4)]
        AS age_group,
    gender, insurance_type, admission_date, discharge_date, length_of_stay,
    ((length_of_stay > 7) IS TRUE)::INT AS long_stay,
    admission_type, discharge_disposition,
    ((isodow(admission_date) > 5) IS TRUE)::INT AS weekend_admission,
    ((isodow(discharge_date) > 5) IS TRUE)::INT AS weekend_discharge,
    ['Winter', 'Spring', 'Summer', 'Fall'][coalesce(month(admission_date) % 12 // 3 + 1, 4)] AS admission_season
FROM ${known_stays}
