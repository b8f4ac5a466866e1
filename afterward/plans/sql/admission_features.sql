WITH sized AS (
    SELECT
        * EXCLUDE (readmission_30_day),
        greatest(previous_admissions, 1) * greatest(diagnosis_count, 1) * greatest(lab_test_count, 1)
            * greatest(medication_count, 1) * greatest(procedure_count, 1) AS combinations
    FROM ${admission_true_counts}
)
SELECT
    sized.* EXCLUDE (combinations) REPLACE (
        combinations * sign(previous_admissions) AS previous_admissions,
        combinations * sign(diagnosis_count) AS diagnosis_count,
        combinations // greatest(diagnosis_count, 1) * primary_diagnosis_count AS primary_diagnosis_count,
        combinations * sign(lab_test_count) AS lab_test_count,
        combinations // greatest(lab_test_count, 1) * abnormal_lab_count AS abnormal_lab_count,
        combinations * sign(medication_count) AS medication_count,
        combinations * sign(procedure_count) AS procedure_count
    ),
    readmission_30_day
FROM sized JOIN ${readmission_target} USING (admission_id)
