SELECT
    stay.admission_id,
    count(DISTINCT other.admission_id) AS previous_admissions,
    count(*) FILTER (other.readmission_date <= stay.admission_date) AS previous_readmissions,
    sign(previous_readmissions)::INT AS has_readmission_history
FROM admissions stay
LEFT JOIN ${registered_stays} other
    ON other.patient_id = stay.patient_id
    AND other.discharge_date < stay.admission_date
    AND other.admission_id <> stay.admission_id
GROUP BY stay.admission_id
