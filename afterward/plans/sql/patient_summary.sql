SELECT
    patient_id, age, gender, insurance_type,
    count(admission_id) AS total_admissions,
    count(readmission_id) AS total_readmissions,
    floor(10000 * total_readmissions / nullif(total_admissions, 0) + 0.5) / 100 AS readmission_rate,
    avg(length_of_stay) AS avg_length_of_stay,
    min(admission_date) AS first_admission,
    max(discharge_date) AS last_discharge
FROM patients LEFT JOIN ${registered_stays} USING (patient_id)
GROUP BY patient_id, age, gender, insurance_type
