-- The plausible values of each lab test.
WITH limits (test_name, lowest, highest) AS (
    VALUES ('Hemoglobin', 4, 20), ('Creatinine', 0.1, 15), ('BUN', 2, 150), ('Glucose', 20, 800),
           ('Sodium', 120, 160), ('Potassium', 1.5, 8), ('Chloride', 80, 120), ('CO2', 10, 40)
), kept AS (
    SELECT *, CASE
        WHEN reference_range_low IS NULL OR reference_range_high IS NULL OR abnormal_flag IS NULL THEN abnormal_flag
        WHEN test_value < reference_range_low THEN 'L'
        WHEN test_value > reference_range_high THEN 'H'
        ELSE 'N'
    END AS new_flag
    FROM ${labs_without_nan} LEFT JOIN limits USING (test_name)
    WHERE coalesce(test_value BETWEEN lowest AND highest, true)
)
SELECT
    lab_id, admission_id, test_name, test_value, test_unit, test_date, reference_range_low, reference_range_high,
    new_flag AS abnormal_flag,
    new_flag IS DISTINCT FROM kept.abnormal_flag AS flag_fixed
FROM kept
