WITH stays AS (
    SELECT
        gender, insurance_type, admission_type, discharge_disposition,
        EXISTS (FROM readmissions WHERE original_admission_id = admission_id) AS positive,
        row_number() OVER (ORDER BY admission_date DESC NULLS FIRST, admission_id DESC)
            > count(*) OVER () // 5 * 2 AS training
    FROM ${known_stays}
)
SELECT
    feature,
    coalesce(value, 'Unknown') AS category,
    count(*) FILTER (training) AS train_rows,
    count(*) FILTER (training AND positive) AS train_positives,
    overall.prior,
    20::DOUBLE AS smoothing,
    (train_positives + smoothing * overall.prior) / (train_rows + smoothing) AS encoded
FROM stays UNPIVOT INCLUDE NULLS (value FOR feature IN (gender, insurance_type, admission_type, discharge_disposition)),
    (SELECT avg(positive::INT) AS prior FROM stays WHERE training) overall
GROUP BY feature, category, overall.prior
