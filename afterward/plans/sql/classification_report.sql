WITH counts AS (
    SELECT
        model_name,
        class,
        count(*) FILTER (readmitted = class) AS support,
        count(*) FILTER ((margin >= 0)::INT = class) AS predicted,
        count(*) FILTER (readmitted = class AND (margin >= 0)::INT = class) AS hits,
        coalesce(hits / nullif(predicted, 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM ${encounter_margins}, (VALUES (0), (1)) classes (class)
    GROUP BY model_name, class
)
SELECT model_name, class::VARCHAR AS line, p AS precision, r AS recall, f AS f1, support FROM counts
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM counts GROUP BY model_name
UNION ALL
SELECT
    model_name, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f * support) / sum(support), sum(support)::BIGINT
FROM counts GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM counts GROUP BY model_name
