SELECT
    base.* REPLACE (
        coalesce(age, 0) AS age,
        coalesce(length_of_stay, 0) AS length_of_stay,
        coalesce(gender, 'Unknown') AS gender,
        coalesce(insurance_type, 'Unknown') AS insurance_type,
        coalesce(admission_type, 'Unknown') AS admission_type,
        coalesce(discharge_disposition, 'Unknown') AS discharge_disposition
    ),
    history.* EXCLUDE (admission_id),
    conditions.* EXCLUDE (admission_id),
    labs.* EXCLUDE (admission_id),
    drugs.* EXCLUDE (admission_id),
    readmission_30_day,
    coalesce(days_to_readmission, 0) AS days_to_readmission,
    derived.* EXCLUDE (admission_id),
    split
FROM ${base_features} base
JOIN ${admission_history} history USING (admission_id)
JOIN ${diagnosis_features} conditions USING (admission_id)
JOIN (SELECT coalesce(COLUMNS(*), 0) FROM ${lab_features}) labs USING (admission_id)
JOIN ${medication_features} drugs USING (admission_id)
JOIN ${derived_features} derived USING (admission_id)
JOIN ${split_labels} outcomes USING (admission_id)
