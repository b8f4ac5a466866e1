SELECT feature, 'numeric' AS kind, count(*) - count(value) AS missing_count, unique_values, unique_values < 2 AS dropped
FROM ${cohort_numbers} GROUP BY ALL
UNION ALL
SELECT feature, 'categorical', count(*) - count(value), unique_values, unique_values < 2
FROM ${cohort_texts} GROUP BY ALL
