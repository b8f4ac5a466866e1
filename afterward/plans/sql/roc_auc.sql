WITH ranked AS (
    SELECT
        model_name,
        readmitted,
        rank() OVER (PARTITION BY model_name ORDER BY margin)
            + (count(*) OVER (PARTITION BY model_name, margin) - 1) / 2 AS midrank
    FROM ${encounter_margins}
)
SELECT
    model_name,
    count(*) FILTER (readmitted = 1) AS positives,
    count(*) FILTER (readmitted = 0) AS negatives,
    (sum(midrank * readmitted) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS original_auc,
    (original_auc < 0.5) IS TRUE AS flipped,
    greatest(original_auc, 1 - original_auc) AS auc
FROM ranked
GROUP BY model_name
