WITH centred AS (
    SELECT
        feature, label, imputed,
        avg(imputed) OVER (PARTITION BY feature, label) AS class_mean,
        avg(imputed) OVER (PARTITION BY feature) AS mean
    FROM ${cohort_numbers}
    WHERE unique_values > 1
)
SELECT
    feature,
    CASE WHEN min(label) < max(label)
        THEN sum((class_mean - mean) ** 2) * (count(*) - 2) / nullif(sum((imputed - class_mean) ** 2), 0)
    END AS f_score,
    count(*) - 2 AS dof
FROM centred
GROUP BY feature
