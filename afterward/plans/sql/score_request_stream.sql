WITH bodies AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(request_body) THEN request_body ELSE 'null' END AS body
    FROM api_requests
), fields AS (
    SELECT
        request_id,
        feature,
        json_type(body, '/' || field) AS kind,
        json_extract_string(body, '/' || field) AS text,
        try_cast(text AS DOUBLE) AS number,
        CASE
            WHEN field = 'gender' THEN CASE WHEN kind = 'VARCHAR' THEN (lower(text) = 'female')::INT END
            WHEN kind = 'VARCHAR' THEN CASE WHEN regexp_full_match(text, '-?[0-9]+') THEN try_cast(text AS INT) END
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND number = floor(number) THEN try_cast(number AS INT)
        END AS value
    FROM bodies, (
        VALUES ('age', 'age'), ('time_in_hospital', 'time_in_hospital'),
               ('num_lab_procedures', 'num_lab_procedures'), ('gender', 'gender_Female')
    ) wanted (field, feature)
), weights AS (
    SELECT feature, weight FROM model_weights WHERE model_name = 'short'
), margins AS (
    SELECT request_id, CASE WHEN count(value) = 4 THEN
        coalesce(sum(weight * value::BIGINT), 0) + coalesce((SELECT weight FROM weights WHERE feature = 'intercept'), 0)
    END AS margin
    FROM fields LEFT JOIN weights USING (feature)
    GROUP BY request_id
)
SELECT
    request_id,
    if(margin IS NULL, 'rejected', 'scored') AS status,
    1 / (1 + exp(-margin::DOUBLE)) AS probability,
    (margin > 0)::INT AS readmitted
FROM margins
