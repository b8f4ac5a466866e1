SELECT
    feature,
    coalesce(value, 'Missing') AS category,
    count(*) FILTER (label = 0) AS count_no_readmit,
    count(*) FILTER (label = 1) AS count_readmit,
    count_no_readmit / nullif(sum(count_no_readmit) OVER (PARTITION BY feature), 0) AS share_no_readmit,
    count_readmit / nullif(sum(count_readmit) OVER (PARTITION BY feature), 0) AS share_readmit
FROM ${cohort_texts}
WHERE unique_values > 1
GROUP BY feature, category
