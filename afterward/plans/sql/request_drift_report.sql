WITH baseline AS (
    SELECT feature, value
    FROM (SELECT COLUMNS(* EXCLUDE (patient_id, readmitted))::VARCHAR FROM encounters WHERE readmitted IN (0, 1))
    UNPIVOT (value FOR feature IN (COLUMNS(*)))
), forms AS (
    SELECT request_month, feature, value
    FROM (
        SELECT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS request_month,
               COLUMNS(* EXCLUDE (request_id, received_at))::VARCHAR
        FROM form_requests
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE request_month)))
), counts AS (
    SELECT request_month, feature, value, sum(found) AS found, sum(usual) AS usual
    FROM (
        SELECT *, 1 AS found, 0 AS usual FROM forms
        UNION ALL
        SELECT request_month, feature, value, 0, 1 FROM (SELECT DISTINCT request_month FROM forms), baseline
    )
    GROUP BY ALL
), shares AS (
    SELECT *,
           found / nullif(sum(found) FILTER (value IS NOT NULL) OVER field, 0)
               - usual / nullif(sum(usual) OVER field, 0) AS difference
    FROM counts
    WINDOW field AS (PARTITION BY request_month, feature)
), gaps AS (
    SELECT *,
           sum(difference) FILTER (value IS NOT NULL)
               OVER (PARTITION BY request_month, feature ORDER BY try_cast(value AS BIGINT)) AS gap
    FROM shares
)
SELECT request_month, feature,
       CASE WHEN feature IN ('age', 'time_in_hospital', 'num_lab_procedures', 'num_medications', 'number_diagnoses',
                             'num_procedures') THEN 'numeric' ELSE 'categorical' END AS kind,
       sum(found)::BIGINT AS requests,
       coalesce(sum(found) FILTER (value IS NULL), 0)::BIGINT AS missing_count,
       coalesce(sum(found) FILTER (value IS NOT NULL AND usual = 0), 0)::BIGINT AS unseen_count,
       CASE WHEN kind = 'numeric' THEN max(abs(gap))
            ELSE sum(abs(difference)) FILTER (value IS NOT NULL) / 2 END AS distance
FROM gaps
GROUP BY request_month, feature
