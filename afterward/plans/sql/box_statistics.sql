WITH fenced AS (
    SELECT
        feature, label, value,
        quantile_cont(value, 0.25) OVER box AS q25,
        quantile_cont(value, 0.5) OVER box AS q50,
        quantile_cont(value, 0.75) OVER box AS q75,
        value >= q25 - 1.5 * (q75 - q25) AS above_low_fence,
        value <= q75 + 1.5 * (q75 - q25) AS below_high_fence
    FROM ${cohort_numbers}
    WHERE value IS NOT NULL AND unique_values > 1
    WINDOW box AS (PARTITION BY feature, label)
)
SELECT
    feature, label, count(*) AS value_count, q25, q50, q75,
    least(min(value) FILTER (above_low_fence), q25) AS whisker_low,
    greatest(max(value) FILTER (below_high_fence), q75) AS whisker_high,
    count(*) FILTER (NOT (above_low_fence AND below_high_fence)) AS outlier_count
FROM fenced
GROUP BY feature, label, q25, q50, q75
