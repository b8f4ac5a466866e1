WITH classes AS (
    SELECT feature, label, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, var_pop(value) * n AS squares
    FROM ${cohort_numbers}
    WHERE value IS NOT NULL AND unique_values > 1
    GROUP BY feature, label
)
SELECT
    feature, a.mean AS mean_no_readmit, b.mean AS mean_readmit, a.std AS std_no_readmit, b.std AS std_readmit,
    (a.mean - b.mean) / nullif(sqrt((a.squares + b.squares) / nullif(a.n + b.n - 2, 0) * (1 / a.n + 1 / b.n)), 0)
        AS t_statistic,
    abs(a.mean - b.mean) / nullif(sqrt((a.std ** 2 + b.std ** 2) / 2), 0) AS effect_size,
    a.n + b.n - 2 AS dof
FROM classes a JOIN classes b USING (feature)
WHERE a.label = 0 AND b.label = 1
