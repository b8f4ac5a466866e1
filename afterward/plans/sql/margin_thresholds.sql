SELECT
    model_name,
    row_number() OVER downwards AS point,
    probability AS threshold,
    count(*) FILTER (readmitted = 1) AS positives,
    count(*) FILTER (readmitted = 0) AS negatives,
    (sum(positives) OVER downwards)::BIGINT AS true_positives,
    (sum(negatives) OVER downwards)::BIGINT AS false_positives,
    true_positives / nullif(sum(positives) OVER (PARTITION BY model_name), 0) AS tpr,
    false_positives / nullif(sum(negatives) OVER (PARTITION BY model_name), 0) AS fpr
FROM ${encounter_margins}
GROUP BY model_name, margin, probability
WINDOW downwards AS (PARTITION BY model_name ORDER BY margin DESC)
