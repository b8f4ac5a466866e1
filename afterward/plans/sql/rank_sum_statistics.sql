WITH ranked AS (
    SELECT
        feature,
        label,
        count(*) OVER (PARTITION BY feature, value) AS tied,
        rank() OVER (PARTITION BY feature ORDER BY value) + (tied - 1) / 2 AS midrank
    FROM ${cohort_numbers}
    WHERE value IS NOT NULL AND unique_values > 1
)
SELECT
    feature,
    count(*) FILTER (label = 0) AS n0,
    count(*) FILTER (label = 1) AS n1,
    sum(midrank) FILTER (label = 0) - n0 * (n0 + 1) / 2 AS u_statistic,
    (abs(u_statistic - n0 * n1 / 2) - 0.5)
        / sqrt(n0 * n1 / 12 * (count(*) + 1 - sum(tied * tied - 1) / (count(*) * (count(*) - 1)))) AS z
FROM ranked
GROUP BY feature
HAVING n0 > 0 AND n1 > 0
