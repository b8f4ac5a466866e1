WITH counts AS (
    SELECT
        admission_id,
        count(lab_id) AS lab_test_count,
        count(*) FILTER (abnormal_flag IN ('L', 'H')) AS abnormal_lab_count,
        floor(10000 * abnormal_lab_count / greatest(lab_test_count, 1) + 0.5) / 100 AS abnormal_lab_percentage
    FROM admissions LEFT JOIN lab_results USING (admission_id)
    GROUP BY admission_id
)
SELECT * FROM counts JOIN ${lab_peaks} USING (admission_id)
