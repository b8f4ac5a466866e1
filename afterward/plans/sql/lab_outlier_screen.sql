WITH measured AS (SELECT * FROM lab_results WHERE isfinite(test_value)),
tests AS (
    SELECT test_name AS test, quantile_cont(test_value, 0.25) AS q1, quantile_cont(test_value, 0.75) AS q3,
           avg(test_value) AS mean, stddev_samp(test_value) AS deviation
    FROM measured GROUP BY test_name
)
SELECT DISTINCT
    lab_id, test_name, test_value,
    greatest(q1 - test_value, test_value - q3) > 3 * (q3 - q1) + 1e-9 AS by_iqr,
    coalesce(abs(test_value - mean) > 3 * deviation + 1e-9, false) AS by_zscore
FROM measured JOIN tests ON test_name IS NOT DISTINCT FROM test
WHERE by_iqr OR by_zscore
