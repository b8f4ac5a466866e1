SELECT admission_id, earlier.*
FROM admissions stay, LATERAL (
    SELECT
        count(*) AS previous_admissions,
        coalesce(avg(other.length_of_stay), 0) AS avg_previous_los,
        coalesce(max(other.length_of_stay), 0) AS max_previous_los,
        coalesce(stay.admission_date - max(other.discharge_date), 365)::INT AS days_since_last_discharge,
        count(readmission_id) AS previous_readmissions,
        sign(count(readmission_id))::INT AS has_readmission_history
    FROM ${registered_stays} other
    WHERE other.patient_id = stay.patient_id AND other.discharge_date < stay.admission_date
) earlier
