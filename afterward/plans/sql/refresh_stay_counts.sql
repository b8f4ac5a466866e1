WITH entries AS (
    SELECT admission_id, created_date FROM diagnoses
    UNION ALL SELECT admission_id, created_date FROM lab_results
    UNION ALL SELECT admission_id, created_date FROM medications
    UNION ALL SELECT admission_id, created_date FROM stay_procedures
    UNION ALL SELECT original_admission_id, created_date FROM readmissions
), latest AS (
    SELECT admission_id, max(created_date) AS last_entry FROM entries GROUP BY admission_id
)
SELECT
    counts.* EXCLUDE (primary_diagnosis_count),
    CASE
        WHEN epoch_us(created_date) >= epoch_us(TIMESTAMP '2025-07-01') THEN 'inserted'
        WHEN epoch_us(last_entry) >= epoch_us(TIMESTAMP '2025-07-01') THEN 'updated'
        ELSE 'kept'
    END AS last_action
FROM ${stay_record_counts} counts JOIN admissions USING (admission_id) LEFT JOIN latest USING (admission_id)
