WITH prescribed AS (
    SELECT admission_id, count(medication_id) AS medication_count, list_distinct(list(medication_name)) AS drugs
    FROM admissions LEFT JOIN medications USING (admission_id)
    GROUP BY admission_id
)
SELECT
    admission_id,
    medication_count,
    len(drugs) AS unique_medications,
    list_has_any(drugs, ['Warfarin', 'Insulin'])::INT AS high_risk_meds,
    (contains(translate(array_to_string(drugs, '|'), 'INSUL', 'insul'), 'insulin') IS TRUE)::INT AS on_insulin,
    list_contains(drugs, 'Furosemide')::INT AS on_diuretics,
    list_contains(drugs, 'Prednisone')::INT AS on_steroids,
    (len(drugs) >= 5)::INT AS polypharmacy
FROM prescribed
