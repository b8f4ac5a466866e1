WITH features AS (
    SELECT COLUMNS(* EXCLUDE (admission_id, patient_id, admission_date, discharge_date, split))::VARCHAR
    FROM ${build_training_dataset}
    WHERE split = 'train'
), cells AS (
    SELECT
        feature_name,
        cell,
        regexp_matches(feature_name, 'gender|_group|_type|_disposition|_season|_combo') AS is_text,
        CASE WHEN NOT is_text THEN try_cast(cell AS DOUBLE) END AS value
    FROM features UNPIVOT INCLUDE NULLS (cell FOR feature_name IN (*))
)
SELECT
    feature_name,
    if(is_text, 'text', 'numeric') AS data_type,
    count(*) - count(cell) AS missing_count,
    100 * missing_count / count(*) AS missing_percentage,
    if(is_text, count(DISTINCT cell), count(DISTINCT round(value, 9))) AS unique_values,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75
FROM cells
GROUP BY feature_name, is_text
