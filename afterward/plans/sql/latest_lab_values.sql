WITH latest AS (
    SELECT * FROM lab_results WHERE NOT isnan(test_value)
    QUALIFY row_number() OVER (PARTITION BY admission_id, test_name ORDER BY test_date DESC NULLS LAST, lab_id DESC) = 1
)
SELECT
    admission_id,
    any_value(test_value) FILTER (test_name = 'hemoglobin') AS hemoglobin,
    any_value(test_value) FILTER (test_name = 'glucose') AS glucose,
    any_value(test_value) FILTER (test_name = 'creatinine') AS creatinine,
    any_value(test_value) FILTER (test_name = 'sodium') AS sodium,
    any_value(test_value) FILTER (test_name = 'potassium') AS potassium,
    any_value(test_value) FILTER (test_name = 'bun') AS bun,
    any_value(test_value) FILTER (test_name = 'wbc_count') AS wbc_count
FROM admissions LEFT JOIN latest USING (admission_id)
GROUP BY admission_id
