WITH counts AS (
    SELECT
        admission_id,
        count(DISTINCT lab_id) AS lab_test_count,
        count(DISTINCT lab_id) FILTER (abnormal_flag IN ('L', 'H')) AS abnormal_lab_count,
        floor(10000 * abnormal_lab_count / lab_test_count + 0.5) / 100 AS abnormal_lab_percentage
    FROM lab_results
    GROUP BY admission_id
)
SELECT * FROM counts JOIN ${lab_peaks} USING (admission_id)
