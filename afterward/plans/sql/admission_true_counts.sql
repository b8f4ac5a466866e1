SELECT stay.*, earlier.*, records.* EXCLUDE (admission_id)
FROM ${known_stays} stay
JOIN ${stay_record_counts} records USING (admission_id),
LATERAL (
    SELECT count(*) AS previous_admissions, avg(other.length_of_stay) AS avg_previous_los
    FROM admissions other
    WHERE other.patient_id = stay.patient_id AND other.discharge_date < stay.admission_date
) earlier
