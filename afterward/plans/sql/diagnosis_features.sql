WITH coded AS (
    SELECT
        admission_id,
        count(diagnosis_id) AS diagnosis_count,
        count(*) FILTER (primary_diagnosis) AS primary_diagnosis_count,
        list(translate(left(coalesce(icd_code, ''), 3), 'efijn', 'EFIJN')) AS categories
    FROM admissions LEFT JOIN diagnoses USING (admission_id)
    GROUP BY admission_id
)
SELECT
    * EXCLUDE (categories),
    list_contains(categories, 'I50')::INT AS heart_failure,
    list_contains(categories, 'E11')::INT AS diabetes,
    list_contains(categories, 'I10')::INT AS hypertension,
    list_contains(categories, 'J44')::INT AS copd,
    list_contains(categories, 'N18')::INT AS kidney_disease,
    list_contains(categories, 'F03')::INT AS dementia,
    list_contains(categories, 'I25')::INT AS coronary_disease,
    heart_failure + diabetes + hypertension + copd + kidney_disease + dementia AS comorbidity_score
FROM coded
