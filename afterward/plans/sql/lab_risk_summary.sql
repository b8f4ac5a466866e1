SELECT
    test_name,
    count(*) AS test_count,
    avg(test_value) AS avg_value,
    min(test_value) AS min_value,
    max(test_value) AS max_value,
    count(*) FILTER (abnormal_flag IN ('L', 'H')) AS abnormal_count,
    count(readmission_id) AS readmission_count,
    floor(10000 * readmission_count / count(DISTINCT admission_id) + 0.5) / 100 AS readmission_rate
FROM ${labs_without_nan} labs JOIN ${registered_stays} stays USING (admission_id)
GROUP BY test_name
