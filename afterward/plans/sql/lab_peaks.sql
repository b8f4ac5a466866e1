SELECT
    admission_id,
    max(test_value) FILTER (test_name = 'hemoglobin') AS hemoglobin,
    max(test_value) FILTER (test_name = 'glucose') AS glucose,
    max(test_value) FILTER (test_name = 'creatinine') AS creatinine,
    max(test_value) FILTER (test_name = 'sodium') AS sodium,
    max(test_value) FILTER (test_name = 'potassium') AS potassium,
    max(test_value) FILTER (test_name = 'bun') AS bun,
    max(test_value) FILTER (test_name = 'wbc_count') AS wbc_count,
    sign(count(*) FILTER (test_name = 'hemoglobin' AND test_value < 12))::INT AS low_hemoglobin,
    sign(count(*) FILTER (test_name = 'glucose' AND test_value > 180))::INT AS high_glucose,
    sign(count(*) FILTER (test_name = 'creatinine' AND test_value > 1.2))::INT AS high_creatinine,
    sign(count(*) FILTER (test_name = 'wbc_count' AND test_value NOT BETWEEN 4 AND 11))::INT AS abnormal_wbc
FROM admissions FULL JOIN ${labs_without_nan} USING (admission_id)
GROUP BY 1
