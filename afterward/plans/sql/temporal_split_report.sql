SELECT
    split,
    count(*) AS row_count,
    sum(readmission_30_day)::BIGINT AS positives,
    positives / row_count AS positive_rate,
    arg_max(admission_id, from_end) AS first_admission_id,
    arg_min(admission_id, from_end) AS last_admission_id,
    min(admission_date) AS first_date,
    max(admission_date) AS last_date
FROM ${split_labels}
GROUP BY split
