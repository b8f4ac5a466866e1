WITH cells AS (
    SELECT feature, imputed::VARCHAR AS category, label FROM ${cohort_numbers} WHERE unique_values > 1
    UNION ALL
    SELECT feature, coalesce(value, 'Unknown'), label FROM ${cohort_texts} WHERE unique_values > 1
), surprises AS (
    SELECT feature, ln(
        count(*) OVER (PARTITION BY feature, category, label) * count(*) OVER (PARTITION BY feature)
        / (count(*) OVER (PARTITION BY feature, category) * count(*) OVER (PARTITION BY feature, label))
    ) AS information
    FROM cells
)
SELECT feature, favg(information) AS mi_score FROM surprises GROUP BY feature
